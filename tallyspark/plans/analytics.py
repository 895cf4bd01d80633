"""Sales analytics over the stored tables.

Money sums are exact decimals.  Where a sale is priced "with every product row
of its id", the product rows are first collapsed to one summed price per id:
sum(price_i x q) = q x sum(price_i) exactly, so the fact table joins a
dimension with one row per key and keeps one row per sale.  Windows are only
used per client over that client's purchase days, which the date span bounds.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.money import gross_amount, gross_sum, net_amount, net_sum
from tallyspark.functions.text import account_key, name_key, phone_key
from tallyspark.operators.baskets import pairs_in_baskets
from tallyspark.operators.graph import connected_components
from tallyspark.operators.relational import dealt_out, distinct_rows
from tallyspark.operators.sequence import rows_strictly_before
from tallyspark.operators.similarity import similar_texts
from tallyspark.session import shared_folder
from tallyspark.schema import CASH, GROSS_SUM_TYPE, NET_SUM_TYPE, NON_CASH
from tallyspark.sources.store import Store

# Recency is measured from the last day of the sales period.
RECENCY_REFERENCE_DATE = dt.date(2024, 12, 31)


def price_per_product(products: DataFrame) -> DataFrame:
    """One row per product id: the sum of the prices of its distinct rows."""
    return products.distinct().groupBy("product_id").agg(F.sum("price").alias("price"))


def priced_sales(sales: DataFrame, products: DataFrame, how: str = "inner") -> DataFrame:
    """Distinct sales with the summed price of their product rows (inner: product must exist)."""
    return distinct_rows(sales).join(price_per_product(products), "product_id", how)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda x, y: x.unionByName(y), frames)


def _month(col: str = "sale_date") -> Column:
    return F.trunc(F.col(col), "month").alias("month")


def daily_sales_totals(store: Store) -> DataFrame:
    """Per sale date and payment value: sales, units, gross and net amounts."""
    sales = priced_sales(store.sales.filter(F.col("sale_date").isNotNull()), store.products, "left")
    return sales.groupBy("sale_date", "payment_method").agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.sum("quantity").cast("bigint").alias("units"),
        gross_sum(gross_amount()).alias("gross_amount"),
        net_sum(net_amount()).alias("net_amount"),
    )


def monthly_client_spend(store: Store) -> DataFrame:
    """Gross and net spend per client per calendar month."""
    sales = priced_sales(
        store.sales.filter(F.col("client_id").isNotNull() & F.col("sale_date").isNotNull()), store.products
    )
    return sales.groupBy("client_id", _month()).agg(
        F.count(F.lit(1)).alias("sales_count"),
        gross_sum(gross_amount()).alias("gross_amount"),
        net_sum(net_amount()).alias("net_amount"),
    )


def _ranked_top(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """Top n rows in ``order`` with rank 1..n; a distributed top-n, then a window over n rows."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def product_sales_ranking(store: Store, n: int = 100) -> DataFrame:
    """The n products with the highest gross revenue, with units sold."""
    per_product = (
        priced_sales(store.sales, store.products)
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("bigint").alias("units"), gross_sum(gross_amount()).alias("gross_amount"))
        .filter(F.col("gross_amount").isNotNull())
    )
    ranked = _ranked_top(per_product, [F.col("gross_amount").desc(), F.col("product_id").asc()], n)
    return ranked.select("rank", "product_id", "units", "gross_amount")


def top_clients_by_net_spend(store: Store, n: int = 100) -> DataFrame:
    """The n clients with the highest net spend after discounts."""
    per_client = (
        priced_sales(store.sales.filter(F.col("client_id").isNotNull()), store.products)
        .groupBy("client_id")
        .agg(net_sum(net_amount()).alias("net_amount"), gross_sum(gross_amount()).alias("gross_amount"))
        .filter(F.col("net_amount").isNotNull())
    )
    ranked = _ranked_top(per_client, [F.col("net_amount").desc(), F.col("client_id").asc()], n)
    return ranked.select("rank", "client_id", "net_amount", "gross_amount")


def top_products_per_client(store: Store, n: int = 3) -> DataFrame:
    """Each client's n most-bought products by units.

    The rank filter lets Spark cut each client to n rows per map task before
    the shuffle, so the wholesale client reaches one task as a few rows.
    """
    units = (
        distinct_rows(store.sales)
        .filter(F.col("client_id").isNotNull() & F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
        .groupBy("client_id", "product_id")
        .agg(F.sum("quantity").cast("bigint").alias("units"))
    )
    order = Window.partitionBy("client_id").orderBy(F.col("units").desc(), F.col("product_id").asc())
    ranked = units.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
    return ranked.select("client_id", F.col("rank").cast("int").alias("rank"), "product_id", "units")


def _client_kinds(clients: DataFrame) -> DataFrame:
    """(client id, kind, m): m distinct client rows of that id carry that kind."""
    return clients.distinct().groupBy("client_id", "legal_or_physical").agg(F.count(F.lit(1)).alias("_m"))


def client_kind_summary(store: Store) -> DataFrame:
    """Sales and gross revenue by client kind, each sale joined to every client and product row."""
    per_client = (
        priced_sales(store.sales, store.products)
        .groupBy("client_id")
        .agg(F.count(F.lit(1)).alias("_sales"), F.sum(gross_amount()).alias("_gross"))
    )
    return (
        _client_kinds(store.clients)
        .join(per_client, "client_id")
        .groupBy("legal_or_physical")
        .agg(
            F.count(F.lit(1)).alias("clients"),
            F.sum("_sales").cast("bigint").alias("sales_count"),
            F.sum(F.col("_gross") * F.col("_m")).cast(GROSS_SUM_TYPE).alias("gross_amount"),
        )
    )


def delivery_cost_by_client(store: Store) -> DataFrame:
    """Per client: deliveries, priced deliveries, their total and average cost."""
    deliveries = distinct_rows(store.sales).filter(F.col("delivery_needed") & F.col("client_id").isNotNull())
    return deliveries.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count("delivery_cost").alias("priced_deliveries"),
        F.sum("delivery_cost").cast(GROSS_SUM_TYPE).alias("cost_total"),
        (F.sum("delivery_cost").cast("double") / F.count("delivery_cost")).alias("cost_avg"),
    )


def stock_shortfall(store: Store) -> DataFrame:
    """Products whose units sold exceed the recorded stock (sales never reduce stock)."""
    sold = (
        distinct_rows(store.sales)
        .filter(F.col("product_id").isNotNull() & (F.col("quantity") > 0))
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("bigint").alias("units_sold"))
    )
    stocks = store.products.select("product_id", "stock_quantity").filter(F.col("stock_quantity").isNotNull()).distinct()
    return (
        stocks.join(sold, "product_id")
        .filter(F.col("units_sold") > F.col("stock_quantity"))
        .select(
            "product_id",
            "stock_quantity",
            "units_sold",
            (F.col("units_sold") - F.col("stock_quantity")).cast("bigint").alias("shortfall"),
        )
    )


def idle_clients(store: Store) -> DataFrame:
    """Client ids no sale references, with how many stored rows carry each."""
    referenced = store.sales.select("client_id").filter(F.col("client_id").isNotNull()).distinct()
    return (
        store.clients.groupBy("client_id")
        .agg(F.count(F.lit(1)).alias("stored_rows"))
        .join(referenced, "client_id", "left_anti")
    )


def duplicate_company_names(store: Store) -> DataFrame:
    """Name keys (case, spacing, Unicode form and apostrophes normalized) shared by several ids."""
    names = store.clients.select("client_id", "company_name").filter(F.col("company_name").isNotNull()).distinct()
    keyed = names.select(name_key("company_name").alias("name_key"), "client_id").distinct()
    return (
        keyed.groupBy("name_key")
        .agg(F.array_sort(F.collect_list("client_id")).alias("client_ids"), F.count(F.lit(1)).alias("clients"))
        .filter(F.col("clients") >= 2)
    )


def similar_company_names(store: Store) -> DataFrame:
    """Pairs of different name keys at most two typing errors apart, which may mean the same client."""
    names = store.clients.select("company_name").filter(F.col("company_name").isNotNull()).distinct()
    pairs = similar_texts(names.select(name_key("company_name").alias("name_key")), "name_key")
    return pairs.select(F.col("text_a").alias("name_a"), F.col("text_b").alias("name_b"), "edits")


def discount_impact_by_month(store: Store) -> DataFrame:
    """Per month: revenue given away by discounts and how many sales had none."""
    sales = priced_sales(store.sales.filter(F.col("sale_date").isNotNull()), store.products)
    discounted = F.col("discount").isNotNull()
    gross = F.sum(F.when(discounted, gross_amount()))
    net = F.sum(F.when(discounted, net_amount()))
    return sales.groupBy(_month()).agg(
        F.count(F.when(discounted, F.lit(1))).alias("discounted_sales"),
        gross.cast(GROSS_SUM_TYPE).alias("gross_discounted"),
        net.cast(NET_SUM_TYPE).alias("net_discounted"),
        (gross - net).cast(NET_SUM_TYPE).alias("given_away"),
        F.count(F.when(~discounted, F.lit(1))).alias("undiscounted_sales"),
    )


def payment_mix_by_product(store: Store) -> DataFrame:
    """Per product: units paid in cash, non-cash and other values, and the cash share."""
    sales = distinct_rows(store.sales).filter(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
    method = F.col("payment_method")
    cash = F.sum(F.when(method == CASH, F.col("quantity")).otherwise(0)).cast("bigint")
    non_cash = F.sum(F.when(method == NON_CASH, F.col("quantity")).otherwise(0)).cast("bigint")
    other = F.sum(
        F.when(method.isNull() | ~method.isin(CASH, NON_CASH), F.col("quantity")).otherwise(0)
    ).cast("bigint")
    mix = sales.groupBy("product_id").agg(
        cash.alias("cash_units"), non_cash.alias("non_cash_units"), other.alias("other_units")
    )
    paid = F.col("cash_units") + F.col("non_cash_units")
    return mix.withColumn(
        "cash_share", F.when(paid != 0, F.col("cash_units").cast("double") / paid.cast("double"))
    )


def _purchase_days(sales: DataFrame) -> DataFrame:
    return sales.filter(F.col("client_id").isNotNull() & F.col("sale_date").isNotNull())


def first_and_last_purchase(store: Store) -> DataFrame:
    """Per client: first and last purchase dates, span in days, distinct purchase days."""
    days = _purchase_days(store.sales).select("client_id", "sale_date").distinct()
    return days.groupBy("client_id").agg(
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        F.datediff(F.max("sale_date"), F.min("sale_date")).cast("int").alias("span_days"),
        F.count(F.lit(1)).alias("purchase_days"),
    )


def client_buying_periods(store: Store, most_days_apart: int = 30) -> DataFrame:
    """Each client's periods of regular buying: purchase days with at most ``most_days_apart`` days between them."""
    sales = distinct_rows(store.sales).filter(F.col("client_id").isNotNull() & F.col("sale_date").isNotNull())
    # per day first: a client's periods are then found among no more rows than the calendar has days
    days = sales.groupBy("client_id", "sale_date").agg(F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("units"))
    # half a day more, so that it doesn't matter whether sessions that just touch are merged
    period = F.session_window(F.col("sale_date").cast("timestamp_ntz"), f"{most_days_apart} days 12 hours")
    return dealt_out(days, "client_id").groupBy("client_id", period).agg(
        F.min("sale_date").alias("first_day"),
        F.max("sale_date").alias("last_day"),
        F.count(F.lit(1)).alias("purchase_days"),
        F.sum("sales").alias("sales"),
        F.sum("units").alias("units"),
    ).drop("session_window")


def cohort_retention(store: Store) -> DataFrame:
    """Clients by month of first purchase, and how many of them buy in each later month.

    One row per (cohort month, months since it) with at least one active
    client; months_since = 0 is the cohort's size.  Two aggregations and a join
    on client id, no window.
    """
    active = (
        _purchase_days(store.sales)
        .select("client_id", F.trunc("sale_date", "month").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("client_id").agg(F.min("month").alias("cohort_month"))
    return (
        active.join(cohorts, "client_id")
        .select(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
            "client_id",
        )
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("clients"))
    )


def repeat_purchase_intervals(store: Store) -> DataFrame:
    """Each purchase day after a client's first, with days since the previous one."""
    per_day = (
        _purchase_days(distinct_rows(store.sales))
        .groupBy("client_id", "sale_date")
        .agg(F.count(F.lit(1)).alias("sales_that_day"))
    )
    previous = F.lag("sale_date").over(Window.partitionBy("client_id").orderBy("sale_date"))
    return (
        per_day.withColumn("_prev", previous)
        .filter(F.col("_prev").isNotNull())
        .select(
            "client_id",
            "sale_date",
            F.datediff("sale_date", "_prev").cast("int").alias("gap_days"),
            "sales_that_day",
        )
    )


def running_client_spend(store: Store) -> DataFrame:
    """Per client and purchase day: that day's gross spend and the running total."""
    per_day = (
        priced_sales(_purchase_days(store.sales), store.products)
        .groupBy("client_id", "sale_date")
        .agg(F.sum(gross_amount()).alias("day_gross"))
    )
    upto = Window.partitionBy("client_id").orderBy("sale_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        "client_id",
        "sale_date",
        F.col("day_gross").cast(GROSS_SUM_TYPE).alias("day_gross"),
        F.sum("day_gross").over(upto).cast(GROSS_SUM_TYPE).alias("running_gross"),
    )


def client_rfm_scores(store: Store) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 for every client with a dated sale.

    score = 1 + floor(5 b / n), b = clients strictly worse.  b comes from a
    range-partitioned count of smaller values, never a window over all clients.
    """
    shared_folder(store.sales.sparkSession)
    sales = distinct_rows(store.sales).filter(F.col("client_id").isNotNull())
    frequency = sales.groupBy("client_id").agg(
        F.max("sale_date").alias("_last"), F.count(F.lit(1)).alias("frequency")
    )
    monetary = (
        sales.join(price_per_product(store.products), "product_id")
        .groupBy("client_id")
        .agg(F.sum(gross_amount()).alias("_money"))
    )
    per_client = (
        frequency.filter(F.col("_last").isNotNull())
        .join(monetary, "client_id", "left")
        .select(
            "client_id",
            F.datediff(F.lit(RECENCY_REFERENCE_DATE), F.col("_last")).cast("int").alias("recency_days"),
            "frequency",
            F.coalesce(F.col("_money"), F.lit(0)).cast(GROSS_SUM_TYPE).alias("monetary"),
        )
        .withColumn("_neg_recency", -F.col("recency_days"))
        .checkpoint(eager=True)
    )
    n = per_client.count()
    metrics = {"r_score": "_neg_recency", "f_score": "frequency", "m_score": "monetary"}
    stacked = _union(
        [
            per_client.select(F.lit(score).alias("_metric"), F.col(col).cast("decimal(38,2)").alias("_value"))
            for score, col in metrics.items()
        ],
    )
    below = rows_strictly_before(stacked, "_value", name="_b", partition_by="_metric")
    scored = per_client
    for score, col in metrics.items():
        b = below.filter(F.col("_metric") == score).select(F.col("_value"), "_b")
        scored = scored.join(b, F.col(col).cast("decimal(38,2)") == b["_value"], "left").withColumn(
            score, (F.lit(1) + F.floor(F.lit(5) * F.col("_b") / F.lit(n))).cast("int")
        ).drop("_value", "_b")
    return scored.select("client_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def sales_cube_kind_payment_delivery(store: Store) -> DataFrame:
    """Sales count and gross revenue for all 8 groupings of kind, payment value and delivery flag.

    A sale joins every client row of its id.  Cells that keep the kind count
    the sale once per kind it joins; cells that roll the kind up count it once
    and weight its gross by all its client rows.  Both are pre-aggregated to
    one row per cell before the grouping sets run.
    """
    sales = priced_sales(store.sales, store.products).select(
        "client_id", "payment_method", "delivery_needed", gross_amount().alias("_gross")
    )
    kinds = _client_kinds(store.clients)
    by_kind = (
        sales.join(kinds, "client_id")
        .groupBy("legal_or_physical", "payment_method", "delivery_needed")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col("_gross") * F.col("_m")).alias("_g"))
    )
    rows_per_client = kinds.groupBy("client_id").agg(F.sum("_m").alias("_rows"))
    any_kind = (
        sales.join(rows_per_client, "client_id")
        .groupBy("payment_method", "delivery_needed")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col("_gross") * F.col("_rows")).alias("_g"))
    )
    k, p, d = "legal_or_physical", "payment_method", "delivery_needed"
    kept = by_kind.groupingSets([[k, p, d], [k, p], [k, d], [k]], k, p, d).agg(
        F.grouping_id().alias("grouping_id"), F.sum("_n").alias("sales_count"), F.sum("_g").alias("gross_amount")
    )
    rolled = any_kind.groupingSets([[p, d], [p], [d], []], p, d).agg(
        (F.grouping_id() + F.lit(4)).alias("grouping_id"), F.sum("_n").alias("sales_count"), F.sum("_g").alias("gross_amount")
    ).withColumn(k, F.lit(None).cast("string"))
    return kept.unionByName(rolled).select(
        k,
        p,
        d,
        F.col("grouping_id").cast("int").alias("grouping_id"),
        F.col("sales_count").cast("bigint").alias("sales_count"),
        F.col("gross_amount").cast(GROSS_SUM_TYPE).alias("gross_amount"),
    )


def basket_items(store: Store) -> DataFrame:
    """Distinct (client, day, product) with all three known: the products of each basket."""
    return (
        store.sales.select("client_id", "sale_date", "product_id")
        .filter(F.col("client_id").isNotNull() & F.col("sale_date").isNotNull() & F.col("product_id").isNotNull())
        .distinct()
    )


def product_copurchase_pairs(store: Store, min_baskets: int = 5) -> DataFrame:
    """Product pairs bought by one client on one day in at least ``min_baskets`` baskets."""
    return pairs_in_baskets(basket_items(store), min_baskets)


def client_identity_clusters(store: Store) -> DataFrame:
    """Client ids linked through shared phone or account keys, transitively; clusters of 2+ ids."""
    keys = store.clients.select(
        "client_id",
        F.array_compact(
            F.array(
                F.concat(F.lit("phone:"), phone_key("phone")),
                F.concat(F.lit("account:"), account_key("account_number")),
            )
        ).alias("_keys"),
    )
    links = keys.select("client_id", F.explode("_keys").alias("link_key")).distinct()
    labels = connected_components(links, "client_id", "link_key")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        labels.join(sizes.filter(F.col("cluster_size") >= 2), "component")
        .select("client_id", F.col("component").alias("cluster_id"), "cluster_size")
    )


# DuckDB statements stating each result over the stored tables, for the tests.
# Each sale is priced by a correlated sum over its product rows, independent of
# the collapsed-price join the Spark plans use.

PRICED_SALES_SQL = """
WITH s AS (SELECT *, ROW_NUMBER() OVER () AS rid FROM (SELECT DISTINCT * FROM store_sales)),
     p AS (SELECT DISTINCT * FROM store_products),
     c AS (SELECT DISTINCT * FROM store_clients),
     sp AS (
       SELECT s.*,
         (SELECT SUM(CAST(p.price AS DECIMAL(38,2)) * s.quantity) FROM p WHERE p.product_id = s.product_id) AS gross,
         (SELECT SUM(CAST(p.price AS DECIMAL(38,2)) * s.quantity * (100 - s.discount) * 0.01)
            FROM p WHERE p.product_id = s.product_id) AS net,
         EXISTS (SELECT 1 FROM p WHERE p.product_id = s.product_id) AS has_product
       FROM s)
"""

DAILY_SALES_TOTALS_SQL = (
    PRICED_SALES_SQL
    + """
SELECT sale_date, payment_method, COUNT(*) AS sales_count, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(gross) AS DECIMAL(38,2)) AS gross_amount, CAST(SUM(net) AS DECIMAL(38,6)) AS net_amount
FROM sp WHERE sale_date IS NOT NULL GROUP BY sale_date, payment_method
"""
)

MONTHLY_CLIENT_SPEND_SQL = (
    PRICED_SALES_SQL
    + """
SELECT client_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, COUNT(*) AS sales_count,
       CAST(SUM(gross) AS DECIMAL(38,2)) AS gross_amount, CAST(SUM(net) AS DECIMAL(38,6)) AS net_amount
FROM sp WHERE client_id IS NOT NULL AND sale_date IS NOT NULL AND has_product GROUP BY ALL
"""
)

PRODUCT_SALES_RANKING_SQL = (
    PRICED_SALES_SQL
    + """
, g AS (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(gross) AS DECIMAL(38,2)) AS gross_amount
        FROM sp WHERE has_product GROUP BY product_id HAVING SUM(gross) IS NOT NULL)
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY gross_amount DESC, product_id) AS INTEGER) AS rank,
         product_id, units, gross_amount FROM g) WHERE rank <= 100
"""
)

TOP_CLIENTS_BY_NET_SPEND_SQL = (
    PRICED_SALES_SQL
    + """
, g AS (SELECT client_id, CAST(SUM(net) AS DECIMAL(38,6)) AS net_amount, CAST(SUM(gross) AS DECIMAL(38,2)) AS gross_amount
        FROM sp WHERE client_id IS NOT NULL AND has_product GROUP BY client_id HAVING SUM(net) IS NOT NULL)
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY net_amount DESC, client_id) AS INTEGER) AS rank,
         client_id, net_amount, gross_amount FROM g) WHERE rank <= 100
"""
)

TOP_PRODUCTS_PER_CLIENT_SQL = """
WITH u AS (SELECT client_id, product_id, CAST(SUM(quantity) AS BIGINT) AS units
           FROM (SELECT DISTINCT * FROM store_sales)
           WHERE client_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL)
SELECT * FROM (
  SELECT client_id,
         CAST(ROW_NUMBER() OVER (PARTITION BY client_id ORDER BY units DESC, product_id) AS INTEGER) AS rank,
         product_id, units FROM u) WHERE rank <= 3
"""

CLIENT_KIND_SUMMARY_SQL = (
    PRICED_SALES_SQL
    + """
SELECT c.legal_or_physical, COUNT(DISTINCT sp.client_id) AS clients, COUNT(DISTINCT sp.rid) AS sales_count,
       CAST(SUM(sp.gross) AS DECIMAL(38,2)) AS gross_amount
FROM sp JOIN c ON sp.client_id = c.client_id WHERE sp.has_product GROUP BY c.legal_or_physical
"""
)

DELIVERY_COST_BY_CLIENT_SQL = """
SELECT client_id, COUNT(*) AS deliveries, COUNT(delivery_cost) AS priced_deliveries,
       CAST(SUM(delivery_cost) AS DECIMAL(38,2)) AS cost_total,
       CASE WHEN COUNT(delivery_cost) > 0 THEN CAST(SUM(delivery_cost) AS DOUBLE) / COUNT(delivery_cost) END AS cost_avg
FROM (SELECT DISTINCT * FROM store_sales) WHERE delivery_needed AND client_id IS NOT NULL GROUP BY client_id
"""

STOCK_SHORTFALL_SQL = """
WITH sold AS (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units_sold
              FROM (SELECT DISTINCT * FROM store_sales) WHERE product_id IS NOT NULL AND quantity > 0 GROUP BY ALL)
SELECT DISTINCT p.product_id, p.stock_quantity, sold.units_sold,
       CAST(sold.units_sold - p.stock_quantity AS BIGINT) AS shortfall
FROM store_products p JOIN sold ON p.product_id = sold.product_id
WHERE p.stock_quantity IS NOT NULL AND sold.units_sold > p.stock_quantity
"""

IDLE_CLIENTS_SQL = """
SELECT client_id, COUNT(*) AS stored_rows FROM store_clients
WHERE client_id NOT IN (SELECT client_id FROM store_sales WHERE client_id IS NOT NULL)
GROUP BY client_id
"""

DISCOUNT_IMPACT_BY_MONTH_SQL = (
    PRICED_SALES_SQL
    + """
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month,
       COUNT(*) FILTER (WHERE discount IS NOT NULL) AS discounted_sales,
       CAST(SUM(gross) FILTER (WHERE discount IS NOT NULL) AS DECIMAL(38,2)) AS gross_discounted,
       CAST(SUM(net) FILTER (WHERE discount IS NOT NULL) AS DECIMAL(38,6)) AS net_discounted,
       CAST(SUM(gross) FILTER (WHERE discount IS NOT NULL) - SUM(net) FILTER (WHERE discount IS NOT NULL)
            AS DECIMAL(38,6)) AS given_away,
       COUNT(*) FILTER (WHERE discount IS NULL) AS undiscounted_sales
FROM sp WHERE sale_date IS NOT NULL AND has_product GROUP BY ALL
"""
)

PAYMENT_MIX_BY_PRODUCT_SQL = """
WITH m AS (
  SELECT product_id,
         CAST(SUM(CASE WHEN payment_method = 'готівковий' THEN quantity ELSE 0 END) AS BIGINT) AS cash_units,
         CAST(SUM(CASE WHEN payment_method = 'безготівковий' THEN quantity ELSE 0 END) AS BIGINT) AS non_cash_units,
         CAST(SUM(CASE WHEN payment_method IS NULL OR payment_method NOT IN ('готівковий', 'безготівковий')
                       THEN quantity ELSE 0 END) AS BIGINT) AS other_units
  FROM (SELECT DISTINCT * FROM store_sales) WHERE product_id IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN cash_units + non_cash_units <> 0
               THEN CAST(cash_units AS DOUBLE) / (cash_units + non_cash_units) END AS cash_share
FROM m
"""

FIRST_AND_LAST_PURCHASE_SQL = """
SELECT client_id, MIN(sale_date) AS first_date, MAX(sale_date) AS last_date,
       CAST(datediff('day', MIN(sale_date), MAX(sale_date)) AS INTEGER) AS span_days,
       COUNT(DISTINCT sale_date) AS purchase_days
FROM store_sales WHERE client_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY client_id
"""

REPEAT_PURCHASE_INTERVALS_SQL = """
WITH d AS (SELECT client_id, sale_date, COUNT(*) AS sales_that_day
           FROM (SELECT DISTINCT * FROM store_sales)
           WHERE client_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL),
     g AS (SELECT *, LAG(sale_date) OVER (PARTITION BY client_id ORDER BY sale_date) AS prev FROM d)
SELECT client_id, sale_date, CAST(datediff('day', prev, sale_date) AS INTEGER) AS gap_days, sales_that_day
FROM g WHERE prev IS NOT NULL
"""

RUNNING_CLIENT_SPEND_SQL = (
    PRICED_SALES_SQL
    + """
, d AS (SELECT client_id, sale_date, SUM(gross) AS day_gross FROM sp
        WHERE client_id IS NOT NULL AND sale_date IS NOT NULL AND has_product GROUP BY ALL)
SELECT client_id, sale_date, CAST(day_gross AS DECIMAL(38,2)) AS day_gross,
       CAST(SUM(day_gross) OVER (PARTITION BY client_id ORDER BY sale_date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_gross
FROM d
"""
)

CLIENT_RFM_SCORES_SQL = (
    PRICED_SALES_SQL
    + """
, k AS (SELECT client_id, CAST(datediff('day', MAX(sale_date), DATE '2024-12-31') AS INTEGER) AS recency_days,
               COUNT(*) AS frequency,
               CAST(COALESCE(SUM(gross) FILTER (WHERE has_product), 0) AS DECIMAL(38,2)) AS monetary
        FROM sp WHERE client_id IS NOT NULL GROUP BY client_id HAVING MAX(sale_date) IS NOT NULL),
  n AS (SELECT COUNT(*) AS n FROM k)
SELECT client_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (RANK() OVER (ORDER BY recency_days DESC) - 1) / n.n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (RANK() OVER (ORDER BY frequency) - 1) / n.n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (RANK() OVER (ORDER BY monetary) - 1) / n.n) AS INTEGER) AS m_score
FROM k, n
"""
)

SALES_CUBE_KIND_PAYMENT_DELIVERY_SQL = (
    PRICED_SALES_SQL
    + """
SELECT c.legal_or_physical, sp.payment_method, sp.delivery_needed,
       CAST(GROUPING(c.legal_or_physical, sp.payment_method, sp.delivery_needed) AS INTEGER) AS grouping_id,
       COUNT(DISTINCT sp.rid) AS sales_count, CAST(SUM(sp.gross) AS DECIMAL(38,2)) AS gross_amount
FROM sp JOIN c ON sp.client_id = c.client_id WHERE sp.has_product
GROUP BY CUBE (c.legal_or_physical, sp.payment_method, sp.delivery_needed)
"""
)

PRODUCT_COPURCHASE_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT client_id, sale_date, product_id FROM store_sales
           WHERE client_id IS NOT NULL AND sale_date IS NOT NULL AND product_id IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS baskets
FROM b x JOIN b y ON x.client_id = y.client_id AND x.sale_date = y.sale_date AND x.product_id < y.product_id
GROUP BY ALL HAVING COUNT(*) >= 5
"""

COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT client_id, CAST(date_trunc('month', sale_date) AS DATE) AS month FROM store_sales
           WHERE client_id IS NOT NULL AND sale_date IS NOT NULL),
c AS (SELECT client_id, MIN(month) AS cohort_month FROM a GROUP BY client_id)
SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       COUNT(*) AS clients
FROM a JOIN c USING (client_id) GROUP BY ALL
"""

CLIENT_BUYING_PERIODS_SQL = """
WITH d AS (SELECT client_id, sale_date, count(*) AS n, sum(quantity) AS q FROM (SELECT DISTINCT * FROM store_sales)
           WHERE client_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL),
b AS (SELECT *, CASE WHEN sale_date - lag(sale_date) OVER w <= 30 THEN 0 ELSE 1 END AS starts FROM d
      WINDOW w AS (PARTITION BY client_id ORDER BY sale_date)),
p AS (SELECT *, sum(starts) OVER (PARTITION BY client_id ORDER BY sale_date) AS period FROM b)
SELECT client_id, min(sale_date), max(sale_date), count(*), CAST(sum(n) AS BIGINT), CAST(sum(q) AS BIGINT)
FROM p GROUP BY client_id, period
"""
