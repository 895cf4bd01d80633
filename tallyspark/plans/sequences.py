"""Products that many clients buy one after the other."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import stored
from tallyspark.sources.store import Store

LEAST_PERCENT = 5


def frequent_purchase_sequences(store: Store, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Sequences of two or more products that at least ``least_percent`` of all buying clients bought on later and later dates.

    Products that fewer clients bought at all are left out first.  Every client buys a bounded
    number of different products on average, so few remain, and the history of even the
    largest client has no more entries than those products times the days of the calendar.
    """
    purchases = store.sales.select("client_id", "sale_date", "product_id").dropna().distinct()
    bought = stored(purchases, "purchase-days")
    clients = bought.select("client_id").distinct().count()
    buyers = bought.select("client_id", "product_id").distinct().groupBy("product_id").count()
    frequent = stored(buyers.filter(F.col("count") * 100 >= clients * least_percent).select("product_id"), "frequent-products")
    days = bought.join(frequent, "product_id").groupBy("client_id", "sale_date").agg(F.collect_list("product_id").alias("products"))
    histories = days.groupBy("client_id").agg(F.array_sort(F.collect_list(F.struct("sale_date", "products"))).alias("days"))
    histories = stored(histories.select(F.col("days.products").alias("sequence")), "purchase-histories")
    rows = histories.count()
    if not rows:
        return histories.select(F.lit(None).cast("array<bigint>").alias("products"), F.lit(0).cast("bigint").alias("clients"))
    # half a client less, so that rounding loses no sequence; the exact limit follows
    share = max(clients * least_percent / 100 - 0.5, 0.5) / rows
    longest = histories.agg(F.max(F.size("sequence"))).first()[0]
    found = PrefixSpan(minSupport=min(share, 1.0), maxPatternLength=max(longest, 2)).findFrequentSequentialPatterns(histories)
    # products bought on the same day are not one after the other
    apart = F.forall("sequence", lambda together: F.size(together) == 1) & (F.size("sequence") > 1)
    enough = F.col("freq") * 100 >= clients * least_percent
    return found.filter(apart & enough).select(F.flatten("sequence").alias("products"), F.col("freq").alias("clients"))
