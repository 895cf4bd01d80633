"""The store's six reports and their batch forms.

* cash sales and delivery sales: one row per sale line with client and product
  names and the net total rounded to cents;
* purchase counts per client, zero included;
* one client's gross and net spend, and the same for every client at once;
* one client's purchase history, and every client's history numbered by date;
* every client's gross spend split into cash and non-cash.

Exact repeated rows of any stored table count once.  A reused id with other
content is a different row and joins like any other.  Aggregations run on the
sales side before the client join, so the join sees one row per client.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.money import gross_amount, gross_sum, net_amount, net_sum, round_money
from tallyspark.functions.text import name_key, normalize_name
from tallyspark.operators.relational import (
    conditional_sum,
    filter_client,
    filter_delivery,
    filter_payment_method,
    hashed,
    join_sales_products,
    join_star,
    limit_rows,
    sort_ascending,
    text_order,
    sort_descending,
)
from tallyspark.operators.sequence import number_rows
from tallyspark.schema import CASH, GROSS_SUM_TYPE, NET_SUM_TYPE, NON_CASH
from tallyspark.sources.store import Store

SALE_REPORT_COLUMNS = [
    "sale_id",
    "sale_date",
    "company_name",
    "product_name",
    "quantity",
    "discount",
    "payment_method",
    "delivery_needed",
    "delivery_cost",
    "total_amount",
]

PURCHASE_COLUMNS = [
    "sale_id",
    "sale_date",
    "product_name",
    "quantity",
    "discount",
    "payment_method",
    "delivery_needed",
    "delivery_cost",
]


def _sale_lines(sales: DataFrame, store: Store, *client_columns: str) -> DataFrame:
    """Join filtered sales to client and product rows; net total rounded to cents."""
    clients = store.clients.select("client_id", "company_name", *client_columns)
    products = store.products.select("product_id", "product_name", "price")
    joined = join_star(sales, clients, products)
    total = round_money(net_amount()).cast(GROSS_SUM_TYPE).alias("total_amount")
    return joined.select(*SALE_REPORT_COLUMNS[:-1], total, *client_columns)


def cash_sales(store: Store) -> DataFrame:
    """Cash sales with client and product names, ordered by client name (Unicode collation).

    The names' order is joined to the clients, so the sale lines carry it and
    are not shuffled by name.
    """
    t = store.distinct()
    ranked = t.clients.join(text_order(t.clients, "company_name", "UNICODE"), "company_name", "left")
    lines = _sale_lines(filter_payment_method(t.sales, CASH), Store(ranked, t.products, t.sales), "_order")
    return sort_ascending(lines, "_order", "sale_id", "product_name").drop("_order")


def delivery_sales(store: Store) -> DataFrame:
    """Sales flagged for delivery, whatever their cost or payment; no order."""
    t = store.distinct()
    return _sale_lines(filter_delivery(t.sales), t)


def first_cash_sale(store: Store) -> DataFrame:
    """The first row of the cash-sales report: a distributed top-1, not a full sort."""
    return limit_rows(cash_sales(store), 1)


def client_purchase_counts(store: Store) -> DataFrame:
    """Sales per (client id, company name), zero for idle clients, highest first."""
    t = store.distinct()
    counts = t.sales.filter(F.col("client_id").isNotNull()).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("purchase_count")
    )
    pairs = t.clients.select("client_id", "company_name").distinct()
    result = pairs.join(counts, "client_id", "left").select(
        "client_id", "company_name", F.coalesce("purchase_count", F.lit(0)).cast("bigint").alias("purchase_count")
    )
    return sort_descending(result, "purchase_count", "client_id", "company_name")


def _client_spend(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Gross and net sums per client id, over sales joined to product rows."""
    priced = join_sales_products(sales.filter(F.col("client_id").isNotNull()), products.select("product_id", "price"))
    return priced.groupBy("client_id").agg(
        F.sum(gross_amount()).alias("_gross"), F.sum(net_amount()).alias("_net")
    )


def all_client_totals(store: Store) -> DataFrame:
    """Gross and unrounded net spend per (client id, company name), for every client with priced sales.

    Each client row with the id takes part in the join, so two stored rows with
    the same id and name count the client's sales twice, as a join would.
    """
    t = store.distinct()
    spend = _client_spend(t.sales, t.products)
    clients = t.clients.select("client_id", F.col("company_name").alias("client_name"))
    return clients.join(spend, "client_id").groupBy("client_id", "client_name").agg(
        F.sum("_gross").cast(GROSS_SUM_TYPE).alias("total_amount"),
        F.sum("_net").cast(NET_SUM_TYPE).alias("discounted_amount"),
    )


def client_totals(store: Store, client_id: int = 1) -> DataFrame:
    """One client's gross and unrounded net spend, per company name; no sales, no row."""
    t = store.distinct()
    sales = filter_client(t.sales, client_id)
    clients = filter_client(t.clients, client_id)
    return (
        _client_spend_rows(sales, clients, t.products)
        .groupBy("client_name")
        .agg(gross_sum("_gross").alias("total_amount"), net_sum("_net").alias("discounted_amount"))
    )


def _client_spend_rows(sales: DataFrame, clients: DataFrame, products: DataFrame) -> DataFrame:
    spend = _client_spend(sales, products)
    return clients.select("client_id", F.col("company_name").alias("client_name")).join(spend, "client_id")


def client_purchases(store: Store, client_id: int = 1) -> DataFrame:
    """One client's sale lines with product names, by sale date (NULL last) then sale id."""
    t = store.distinct()
    sales = filter_client(t.sales, client_id)
    lines = join_sales_products(sales, t.products.select("product_id", "product_name")).select(*PURCHASE_COLUMNS)
    return sort_ascending(lines, "sale_date", "sale_id", "product_name")


def all_client_purchase_histories(store: Store) -> DataFrame:
    """Every client's purchase lines numbered 1, 2, ... in date order per client.

    Numbering is range-partitioned on (client, date, sale, product), so the
    wholesale client's lines spread over many tasks instead of one window.
    Repeated sales are dropped there too: whole product rows are joined, so
    lines of different ones stay apart.
    """
    sales = store.sales.filter(F.col("client_id").isNotNull())
    lines = join_sales_products(sales, store.products.distinct())
    order = [
        F.col("sale_date").asc_nulls_last(),
        F.col("sale_id").asc(),
        F.col("product_name").asc_nulls_last(),
        F.col("quantity").asc_nulls_last(),
        F.col("discount").asc_nulls_last(),
        F.col("payment_method").asc_nulls_last(),
        F.col("delivery_needed").asc_nulls_last(),
        F.col("delivery_cost").asc_nulls_last(),
    ]
    numbered = number_rows(lines, order, partition_by=["client_id"], name="seq", distinct=True)
    return numbered.select("client_id", F.col("seq").cast("int").alias("seq"), *PURCHASE_COLUMNS)


def client_purchase_history_by_name(store: Store, name: str | None = None) -> DataFrame:
    """Purchase lines of all clients who share a company name, however it is spelled; without a name, of every name."""
    t = store.distinct()
    names = t.clients.select("client_id", "company_name").filter(F.col("company_name").isNotNull()).distinct()
    keyed = names.select(name_key("company_name").alias("name_key"), "client_id").distinct()
    if name is not None:
        keyed = keyed.filter(F.col("name_key") == normalize_name(name))
    lines = join_sales_products(t.sales, t.products.select("product_id", "product_name"))
    found = hashed(keyed).join(lines, "client_id").select("name_key", "client_id", *PURCHASE_COLUMNS)
    return sort_ascending(found, "name_key", "sale_date", "sale_id", "product_name")


def payment_summary(store: Store) -> DataFrame:
    """Gross spend per (client id, company name) split into cash and non-cash, by client id."""
    t = store.distinct()
    return sort_ascending(_payment_summary(t.clients, t.sales, t.products), "client_id", "company_name")


def _payment_summary(clients: DataFrame, sales: DataFrame, products: DataFrame) -> DataFrame:
    sums = payment_sums(sales, products)
    pairs = clients.select("client_id", "company_name").distinct()
    return pairs.join(sums, "client_id", "left").select(
        "client_id",
        "company_name",
        F.coalesce("cash_payment", F.lit(0)).cast(GROSS_SUM_TYPE).alias("cash_payment"),
        F.coalesce("non_cash_payment", F.lit(0)).cast(GROSS_SUM_TYPE).alias("non_cash_payment"),
    )


def payment_sums(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Cash and non-cash gross sums per client id (clients with sales only)."""
    priced = join_sales_products(sales.filter(F.col("client_id").isNotNull()), products.select("product_id", "price"))
    return conditional_sum(
        priced,
        ["client_id"],
        "payment_method",
        {"cash_payment": CASH, "non_cash_payment": NON_CASH},
        gross_amount(),
    )


# DuckDB statements stating each report's result over the stored tables,
# used by the tests as an independent oracle.

DISTINCT_TABLES_SQL = """
WITH s AS (SELECT DISTINCT * FROM store_sales),
     c AS (SELECT DISTINCT * FROM store_clients),
     p AS (SELECT DISTINCT * FROM store_products)
"""

_SALE_LINES_SQL = """
SELECT s.sale_id, s.sale_date, c.company_name, p.product_name, s.quantity, s.discount,
       s.payment_method, s.delivery_needed, s.delivery_cost,
       CAST(ROUND(CAST(p.price AS DECIMAL(38,2)) * s.quantity * (100 - s.discount) * 0.01, 2)
            AS DECIMAL(38,2)) AS total_amount
FROM s JOIN c ON s.client_id = c.client_id JOIN p ON s.product_id = p.product_id
"""

CASH_SALES_SQL = DISTINCT_TABLES_SQL + _SALE_LINES_SQL + "WHERE s.payment_method = 'готівковий'"

DELIVERY_SALES_SQL = DISTINCT_TABLES_SQL + _SALE_LINES_SQL + "WHERE s.delivery_needed"

CLIENT_PURCHASE_COUNTS_SQL = (
    DISTINCT_TABLES_SQL
    + """
SELECT k.client_id, k.company_name, COUNT(s.sale_id) AS purchase_count
FROM (SELECT DISTINCT client_id, company_name FROM c) k LEFT JOIN s ON k.client_id = s.client_id
GROUP BY k.client_id, k.company_name
"""
)

_GROSS_SQL = "CAST(p.price AS DECIMAL(38,2)) * s.quantity"
_NET_SQL = "CAST(p.price AS DECIMAL(38,2)) * s.quantity * (100 - s.discount) * 0.01"

CLIENT_TOTALS_SQL = (
    DISTINCT_TABLES_SQL
    + f"""
SELECT c.company_name AS client_name,
       CAST(SUM({_GROSS_SQL}) AS DECIMAL(38,2)) AS total_amount,
       CAST(SUM({_NET_SQL}) AS DECIMAL(38,6)) AS discounted_amount
FROM s JOIN c ON s.client_id = c.client_id JOIN p ON s.product_id = p.product_id
WHERE c.client_id = 1
GROUP BY c.company_name
"""
)

ALL_CLIENT_TOTALS_SQL = (
    DISTINCT_TABLES_SQL
    + f"""
SELECT c.client_id, c.company_name AS client_name,
       CAST(SUM({_GROSS_SQL}) AS DECIMAL(38,2)) AS total_amount,
       CAST(SUM({_NET_SQL}) AS DECIMAL(38,6)) AS discounted_amount
FROM s JOIN c ON s.client_id = c.client_id JOIN p ON s.product_id = p.product_id
GROUP BY c.client_id, c.company_name
"""
)

CLIENT_PURCHASES_SQL = (
    DISTINCT_TABLES_SQL
    + """
SELECT s.sale_id, s.sale_date, p.product_name, s.quantity, s.discount, s.payment_method,
       s.delivery_needed, s.delivery_cost
FROM s JOIN p ON s.product_id = p.product_id
WHERE s.client_id = 1
"""
)

ALL_CLIENT_PURCHASE_HISTORIES_SQL = (
    DISTINCT_TABLES_SQL
    + """
SELECT s.client_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY s.client_id
            ORDER BY s.sale_date ASC NULLS LAST, s.sale_id, p.product_name, s.quantity, s.discount,
                     s.payment_method, s.delivery_needed, s.delivery_cost) AS INTEGER) AS seq,
       s.sale_id, s.sale_date, p.product_name, s.quantity, s.discount, s.payment_method,
       s.delivery_needed, s.delivery_cost
FROM s JOIN p ON s.product_id = p.product_id
WHERE s.client_id IS NOT NULL
"""
)

PAYMENT_SUMMARY_SQL = (
    DISTINCT_TABLES_SQL
    + f"""
, sums AS (
  SELECT s.client_id,
         SUM(CASE WHEN s.payment_method = 'готівковий' THEN {_GROSS_SQL} ELSE 0 END) AS cash_payment,
         SUM(CASE WHEN s.payment_method = 'безготівковий' THEN {_GROSS_SQL} ELSE 0 END) AS non_cash_payment
  FROM s JOIN p ON s.product_id = p.product_id
  GROUP BY s.client_id)
SELECT k.client_id, k.company_name,
       CAST(COALESCE(sums.cash_payment, 0) AS DECIMAL(38,2)) AS cash_payment,
       CAST(COALESCE(sums.non_cash_payment, 0) AS DECIMAL(38,2)) AS non_cash_payment
FROM (SELECT DISTINCT client_id, company_name FROM c) k LEFT JOIN sums ON k.client_id = sums.client_id
"""
)
