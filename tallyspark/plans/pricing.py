"""Sales valued at the price that was listed when they were made.

Price lines carry a product's name, not its id, and count from the day after they
were received.  Looking a price up per sale would put all sales of a popular
product in one task, so prices are found once for each product and day with
sales, and the sales are joined to that by both: a popular product is spread over
as many groups as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.money import gross_amount
from tallyspark.functions.text import name_key
from tallyspark.functions.times import utc_date
from tallyspark.operators.relational import dealt_out, hashed
from tallyspark.plans.inserts import PRODUCT_MONEY_SQL, coerce_product_lines
from tallyspark.schema import GROSS_SUM_TYPE
from tallyspark.sources.store import Store


def prices_by_day(product_lines: DataFrame) -> DataFrame:
    """(name_key, day, price): the last usable price received for a product name on each UTC day."""
    lines = coerce_product_lines(product_lines).filter((F.col("price") > 0) & F.col("product_name").isNotNull())
    latest = F.max_by("price", F.struct("received_at", "batch_id", "line_no")).alias("price")
    return lines.groupBy(name_key("product_name").alias("name_key"), utc_date("received_at").alias("day")).agg(latest)


def latest_before(days: DataFrame, prices: DataFrame) -> DataFrame:
    """For each (name_key, day) in ``days``: the price of the last earlier day that has one, NULL if none has.

    A name has at most one row of each kind for a day, so the calendar bounds every group.
    """
    both = prices.select("name_key", "day", "price", F.lit(True).alias("listed")).unionByName(
        days.select("name_key", "day", F.lit(None).cast("decimal(10,2)").alias("price"), F.lit(False).alias("listed"))
    )
    both = dealt_out(both, "name_key")
    # on the same day the question comes before the new price
    earlier = Window.partitionBy("name_key").orderBy("day", "listed").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("listed_price", F.last("price", ignorenulls=True).over(earlier))
    return found.filter(~F.col("listed")).select("name_key", "day", "listed_price")


def sales_at_listed_price(store: Store, product_lines: DataFrame) -> DataFrame:
    """Each dated sale with every product row of its id: the price listed before that day, today's, and both amounts."""
    dated = store.sales.filter(F.col("sale_date").isNotNull() & F.col("product_id").isNotNull())
    # dealt out as the join below needs them: they are shuffled once, into all partitions
    sales = dealt_out(dated, "product_id", "sale_date").distinct()
    products = store.products.distinct().select(
        "product_id",
        F.col("price").alias("current_price"),
        # no normalized name holds a line break, so products without a name match no price and don't crowd one group
        F.coalesce(name_key("product_name"), F.concat(F.lit("\n"), F.col("product_id").cast("string"))).alias("name_key"),
    )
    days = sales.select("product_id", F.col("sale_date").alias("day")).distinct().join(hashed(products), "product_id")
    days = dealt_out(days, "name_key", "day")
    listed = latest_before(days.select("name_key", "day").distinct(), prices_by_day(product_lines))
    values = days.join(listed, ["name_key", "day"]).withColumnRenamed("day", "sale_date").drop("name_key")
    return sales.join(values, ["product_id", "sale_date"]).select(
        "sale_id",
        "sale_date",
        "product_id",
        "quantity",
        "listed_price",
        "current_price",
        gross_amount("listed_price").cast(GROSS_SUM_TYPE).alias("listed_amount"),
        gross_amount("current_price").cast(GROSS_SUM_TYPE).alias("current_amount"),
    )


# DuckDB statement stating the result over the stored tables and product lines, for the tests.

_KEY_SQL = "trim(regexp_replace(replace(lower(nfc_normalize(product_name)), '’', ''''), '[\\s\\p{Z}]+', ' ', 'g'))"

SALES_AT_LISTED_PRICE_SQL = f"""
WITH lines AS (
  SELECT {_KEY_SQL} AS k, received_at, batch_id, line_no, {PRODUCT_MONEY_SQL} AS price FROM product_inserts),
products AS (SELECT product_id, price AS current_price, {_KEY_SQL} AS k, row_number() OVER () AS n
             FROM (SELECT DISTINCT * FROM store_products)),
days AS (SELECT DISTINCT n, k, sale_date FROM store_sales JOIN products USING (product_id) WHERE sale_date IS NOT NULL),
listed AS (
  SELECT n, sale_date, arg_max(price, (received_at, batch_id, line_no)) AS listed_price
  FROM days JOIN lines ON days.k = lines.k AND received_at < CAST(sale_date AS TIMESTAMP) AND price > 0
  GROUP BY ALL)
SELECT sale_id, sale_date, product_id, quantity, listed_price, current_price,
       CAST(listed_price * quantity AS DECIMAL(38,2)), CAST(current_price * quantity AS DECIMAL(38,2))
FROM (SELECT DISTINCT * FROM store_sales) JOIN products USING (product_id) LEFT JOIN listed USING (n, sale_date)
WHERE sale_date IS NOT NULL
"""
