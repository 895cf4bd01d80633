"""Each building block of the reports, rules and loaders run on its own over the stored tables.

These jobs let an operator be run, inspected (``explain``) and timed in
isolation on real data: a filter returns the rows it keeps, a join its joined
rows, an expression ``sale_id`` and its value, a check its violations, a
writer what it wrote (read back), a registration what it registered.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import schema as S
from tallyspark.functions import money
from tallyspark.operators import quality as Q
from tallyspark.operators import relational as R
from tallyspark.plans import catalog, inserts, loading
from tallyspark.session import new_work_folder
from tallyspark.sources.store import Store, read_store, read_table
from tallyspark.sources.warehouse import create_store_tables, overlay_warehouse


def _store(spark: SparkSession, folder: str) -> Store:
    return read_store(spark, folder).distinct()


# Filters, projections and joins


def filter_payment_method(spark: SparkSession, folder: str) -> DataFrame:
    """Stored sales paid exactly in cash."""
    return R.filter_payment_method(_store(spark, folder).sales, S.CASH)


def filter_delivery(spark: SparkSession, folder: str) -> DataFrame:
    return R.filter_delivery(_store(spark, folder).sales)


def filter_client(spark: SparkSession, folder: str) -> DataFrame:
    return R.filter_client(_store(spark, folder).sales, 1)


def project_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The cash report with its columns renamed to the Ukrainian labels."""
    from tallyspark.plans.reports import cash_sales

    return R.project_labels(cash_sales(read_store(spark, folder)), S.SALE_REPORT_LABELS)


def join_sales_products(spark: SparkSession, folder: str) -> DataFrame:
    t = _store(spark, folder)
    return R.join_sales_products(t.sales, t.products)


def join_star(spark: SparkSession, folder: str) -> DataFrame:
    t = _store(spark, folder)
    return R.join_star(t.sales, t.clients.drop("address", "phone", "contact_person", "account_number"), t.products)


def left_join_client_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = _store(spark, folder)
    return R.left_join_client_sales(t.clients.select("client_id", "company_name"), t.sales)


def left_join_chain(spark: SparkSession, folder: str) -> DataFrame:
    t = _store(spark, folder)
    return R.left_join_chain(
        t.clients.select("client_id", "company_name"), t.sales, t.products.select("product_id", "price")
    )


# Aggregates, sorts and limits


def grouped_count(spark: SparkSession, folder: str) -> DataFrame:
    """COUNT(sale_id) per (client id, name) over the client-sales left join: idle clients count 0."""
    t = _store(spark, folder)
    joined = R.left_join_client_sales(t.clients.select("client_id", "company_name"), t.sales.select("client_id", "sale_id"))
    return R.grouped_count(joined, ["client_id", "company_name"], "sale_id", "purchase_count")


def grouped_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Gross and net sums per client in one pass."""
    t = _store(spark, folder)
    priced = R.join_sales_products(t.sales.filter(F.col("client_id").isNotNull()), t.products.select("product_id", "price"))
    return R.grouped_sum(priced, ["client_id"], {"gross": money.gross_amount(), "net": money.net_amount()})


def conditional_sum(spark: SparkSession, folder: str) -> DataFrame:
    t = _store(spark, folder)
    priced = R.join_sales_products(t.sales, t.products.select("product_id", "price"))
    return R.conditional_sum(
        priced, ["client_id"], "payment_method", {"cash": S.CASH, "non_cash": S.NON_CASH}, money.gross_amount()
    )


def sort_by_text(spark: SparkSession, folder: str) -> DataFrame:
    """Stored clients in the Unicode collation of their names, then by id."""
    clients = _store(spark, folder).clients
    return R.sort_by_text(clients, "company_name", "client_id")


def sort_ascending(spark: SparkSession, folder: str) -> DataFrame:
    return R.sort_ascending(_store(spark, folder).sales, "sale_date", "sale_id")


def sort_descending(spark: SparkSession, folder: str) -> DataFrame:
    t = _store(spark, folder)
    counts = t.sales.groupBy("client_id").agg(F.count(F.lit(1)).alias("sales"))
    return R.sort_descending(counts, "sales", "client_id")


def limit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Top 1 of an ordered relation (a distributed top-n)."""
    return R.limit_rows(sort_descending(spark, folder), 1)


# Expressions: sale_id and the value


def _priced(spark: SparkSession, folder: str) -> DataFrame:
    t = _store(spark, folder)
    return R.join_sales_products(t.sales, t.products.select("product_id", "price"))


def gross_amount(spark: SparkSession, folder: str) -> DataFrame:
    return _priced(spark, folder).select("sale_id", money.gross_amount().alias("gross_amount"))


def net_amount(spark: SparkSession, folder: str) -> DataFrame:
    return _priced(spark, folder).select("sale_id", money.net_amount().alias("net_amount"))


def round_money(spark: SparkSession, folder: str) -> DataFrame:
    return _priced(spark, folder).select("sale_id", money.round_money(money.net_amount()).alias("total_amount"))


def amount_when(spark: SparkSession, folder: str) -> DataFrame:
    return _priced(spark, folder).select(
        "sale_id", money.amount_when(F.col("payment_method") == S.CASH, money.gross_amount()).alias("cash_amount")
    )


def zero_if_null(spark: SparkSession, folder: str) -> DataFrame:
    return _priced(spark, folder).select("sale_id", money.zero_if_null("discount").alias("discount"))


# Single rules, coercion and validation


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_not_null(read_store(spark, folder).sales, S.SALES, "sale_id", S.REQUIRED_COLUMNS[S.SALES])


def check_domain(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_domain(read_store(spark, folder).sales, S.SALES, "sale_id", "payment_method", S.PAYMENT_METHODS)


def check_pattern(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_pattern(read_store(spark, folder).clients, "client_id", "phone", S.PHONE_PATTERN)


def check_lower_bound(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_lower_bounds(read_store(spark, folder).sales, S.SALES, "sale_id", {"quantity": (0, True)})


def check_between(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_between(read_store(spark, folder).sales, "sale_id", "discount", S.DISCOUNT_MIN, S.DISCOUNT_MAX)


def check_length(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_length(read_store(spark, folder).clients, S.CLIENTS, "client_id", S.TEXT_LIMITS[S.CLIENTS])


def coerce_types(spark: SparkSession, folder: str) -> DataFrame:
    return inserts.coerce_sale_lines(read_table(spark, folder, S.SALE_INSERTS))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_primary_key(read_store(spark, folder).sales, S.SALES, "sale_id")


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    store = read_store(spark, folder)
    return Q.check_foreign_key(store.sales, store.clients, "client_id", "sale_id")


def validate_table(spark: SparkSession, folder: str) -> DataFrame:
    store = read_store(spark, folder)
    return Q.validate(store.sales, S.SALES, {"client_id": store.clients, "product_id": store.products})


def cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Delete every requested client and product; the surviving sales, read back from where they were written."""
    out = new_work_folder(spark, "cascade")
    loading.cascade_delete(read_store(spark, folder), read_table(spark, folder, S.REMOVAL_REQUESTS), out).count()
    return spark.read.schema(S.SALES_SCHEMA).parquet(f"{out}/{S.SALES}")


# Sources, sinks and the catalog


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, S.SALE_INSERTS)
    return inserts.assign_ids(lines, "sale_id", inserts.next_id(read_table(spark, folder, S.SALES), "sale_id"))


def append_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Append the product insert lines (coerced, fitted names, new ids) and read the table back."""
    table = overlay_warehouse(folder, new_work_folder(spark, "append")).table(S.PRODUCTS)
    table.append(inserts.product_rows_from_lines(read_table(spark, folder, S.PRODUCT_INSERTS), table.read(spark)))
    return table.read(spark)


def load_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the store's catalog tables, load the insert lines that keep every rule, and count the rows by SQL."""
    database = f"store_{uuid.uuid4().hex}"
    create_store_tables(spark, database, read_store(spark, folder), new_work_folder(spark, "load"))
    lines = [read_table(spark, folder, name) for name in (S.CLIENT_INSERTS, S.PRODUCT_INSERTS, S.SALE_INSERTS)]
    return loading.load_store_batches(spark, database, *lines)


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.scan_relation(spark, S.CLIENTS, read_store(spark, folder))


def _catalog(spark: SparkSession, folder: str, purpose: str) -> str:
    overlay_warehouse(folder, new_work_folder(spark, purpose)).register(spark, "store")
    return "store"


def export_database(spark: SparkSession, folder: str) -> DataFrame:
    db = _catalog(spark, folder, "export-db")
    return catalog.export_database(spark, db, new_work_folder(spark, "export-files"), relations=S.STORED_TABLES)


def register_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the report views, then read the labelled cash view through SQL."""
    db = _catalog(spark, folder, "views-db")
    catalog.register_report_views(spark, db)
    return spark.table(f"{db}.cash_sales_view")


def register_table_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Register the table functions, then call the purchases function for client 1."""
    db = _catalog(spark, folder, "functions-db")
    catalog.register_report_functions(spark, db)
    return catalog.call_table_function(spark, db, "get_client_purchases", 1)


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.run_named_report(read_store(spark, folder), "client_totals", client_id=1)

