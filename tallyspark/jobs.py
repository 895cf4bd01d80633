"""Runnable jobs: each takes a session and the folder holding the store's tables.

These are the entry points a scheduler calls.  Each reads the tables it needs
from ``folder`` (``<folder>/<table>.parquet``) and returns the result as a lazy
DataFrame, except where a job must write (loads, exports), which it does under
the session's shared checkpoint folder before returning its summary.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyspark import schema as S
from tallyspark.plans import (
    analytics,
    approx,
    buyers,
    catalog,
    checks,
    corrections,
    demand,
    feeds,
    inserts,
    learning,
    loading,
    pricing,
    publishing,
    reports,
    sample_rows,
    sequences,
    stock,
)
from tallyspark.session import new_work_folder
from tallyspark.streaming import corrections as stream_corrections
from tallyspark.streaming import ingest
from tallyspark.streaming.ingest import LineSource
from tallyspark.sources.store import read_store, read_table
from tallyspark.sources.warehouse import Warehouse, create_store_tables, overlay_warehouse

# Catalog database the store's tables, views and functions are registered in.
STORE_DATABASE = "store"

# Reports


def cash_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cash_sales(read_store(spark, folder))


def delivery_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delivery_sales(read_store(spark, folder))


def first_cash_sale(spark: SparkSession, folder: str) -> DataFrame:
    return reports.first_cash_sale(read_store(spark, folder))


def client_purchase_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.client_purchase_counts(read_store(spark, folder))


def client_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.client_totals(read_store(spark, folder), client_id=1)


def all_client_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.all_client_totals(read_store(spark, folder))


def client_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return reports.client_purchases(read_store(spark, folder), client_id=1)


def all_client_purchase_histories(spark: SparkSession, folder: str) -> DataFrame:
    return reports.all_client_purchase_histories(read_store(spark, folder))


def payment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payment_summary(read_store(spark, folder))


def client_purchase_history_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return reports.client_purchase_history_by_name(read_store(spark, folder))


# Data quality


def _store_job(check):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return check(read_store(spark, folder))

    run.__doc__ = check.__doc__
    return run


check_required_fields = _store_job(checks.check_required_fields)
check_domains = _store_job(checks.check_domains)
check_phone_pattern = _store_job(checks.check_phone_pattern)
check_lower_bounds = _store_job(checks.check_lower_bounds)
check_discount_range = _store_job(checks.check_discount_range)
check_text_lengths = _store_job(checks.check_text_lengths)
check_primary_keys = _store_job(checks.check_primary_keys)
check_foreign_keys = _store_job(checks.check_foreign_keys)
validate_clients = _store_job(checks.validate_clients)
validate_products = _store_job(checks.validate_products)
validate_sales = _store_job(checks.validate_sales)
data_quality_scorecard = _store_job(checks.data_quality_scorecard)
backdated_sales = _store_job(checks.backdated_sales)

# Analytics

daily_sales_totals = _store_job(analytics.daily_sales_totals)
monthly_client_spend = _store_job(analytics.monthly_client_spend)
product_sales_ranking = _store_job(analytics.product_sales_ranking)
top_clients_by_net_spend = _store_job(analytics.top_clients_by_net_spend)
top_products_per_client = _store_job(analytics.top_products_per_client)
client_kind_summary = _store_job(analytics.client_kind_summary)
delivery_cost_by_client = _store_job(analytics.delivery_cost_by_client)
stock_shortfall = _store_job(analytics.stock_shortfall)
idle_clients = _store_job(analytics.idle_clients)
duplicate_company_names = _store_job(analytics.duplicate_company_names)
similar_company_names = _store_job(analytics.similar_company_names)
discount_impact_by_month = _store_job(analytics.discount_impact_by_month)
payment_mix_by_product = _store_job(analytics.payment_mix_by_product)
first_and_last_purchase = _store_job(analytics.first_and_last_purchase)
repeat_purchase_intervals = _store_job(analytics.repeat_purchase_intervals)
cohort_retention = _store_job(analytics.cohort_retention)
client_buying_periods = _store_job(analytics.client_buying_periods)
demand_change_points = _store_job(demand.demand_change_points)
frequent_purchase_sequences = _store_job(sequences.frequent_purchase_sequences)
running_client_spend = _store_job(analytics.running_client_spend)
client_rfm_scores = _store_job(analytics.client_rfm_scores)
sales_cube_kind_payment_delivery = _store_job(analytics.sales_cube_kind_payment_delivery)
product_copurchase_pairs = _store_job(analytics.product_copurchase_pairs)
client_identity_clusters = _store_job(analytics.client_identity_clusters)
allocate_stock_to_sales = _store_job(stock.allocate_stock_to_sales)
product_abc_classes = _store_job(stock.product_abc_classes)


def sales_at_listed_price(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.sales_at_listed_price(read_store(spark, folder), read_table(spark, folder, S.PRODUCT_INSERTS))


# Approximate aggregates

approx_distinct_buyers_per_product = _store_job(approx.approx_distinct_buyers_per_product)
approx_daily_distinct_clients = _store_job(approx.approx_daily_distinct_clients)
approx_net_amount_quantiles_by_month = _store_job(approx.approx_net_amount_quantiles_by_month)
approx_top_clients_by_sales = _store_job(approx.approx_top_clients_by_sales)


def distinct_buyers_in_any_period(spark: SparkSession, folder: str) -> DataFrame:
    path = new_work_folder(spark, "daily-buyers")
    buyers.add_daily_buyers(read_table(spark, folder, S.SALES), path)
    return buyers.distinct_buyers(spark, path)


# Insert batches


def coerce_sale_inserts(spark: SparkSession, folder: str) -> DataFrame:
    return inserts.coerce_sale_lines(read_table(spark, folder, S.SALE_INSERTS))


def coerce_product_inserts(spark: SparkSession, folder: str) -> DataFrame:
    return inserts.coerce_product_lines(read_table(spark, folder, S.PRODUCT_INSERTS))


def drop_replayed_insert_lines(spark: SparkSession, folder: str) -> DataFrame:
    return inserts.drop_replayed_lines(read_table(spark, folder, S.SALE_INSERTS))


def detect_resent_batches(spark: SparkSession, folder: str) -> DataFrame:
    return inserts.detect_resent_batches(read_table(spark, folder, S.SALE_INSERTS))


def assign_sale_ids(spark: SparkSession, folder: str) -> DataFrame:
    return inserts.assign_sale_ids(read_table(spark, folder, S.SALE_INSERTS), read_table(spark, folder, S.SALES))


# Loads, deletes and the catalog (these write under the shared checkpoint folder)


def _warehouse(spark: SparkSession, folder: str, purpose: str) -> Warehouse:
    return overlay_warehouse(folder, new_work_folder(spark, purpose))


def append_client_inserts(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = _warehouse(spark, folder, "append-clients")
    return loading.append_client_inserts(spark, warehouse, read_table(spark, folder, S.CLIENT_INSERTS))


def append_product_inserts(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = _warehouse(spark, folder, "append-products")
    return loading.append_product_inserts(spark, warehouse, read_table(spark, folder, S.PRODUCT_INSERTS))


def _sql_store(spark: SparkSession, folder: str) -> str:
    """A new catalog database whose tables start as those in ``folder``."""
    database = f"{STORE_DATABASE}_{uuid.uuid4().hex}"
    create_store_tables(spark, database, read_store(spark, folder), new_work_folder(spark, "sql-store"))
    return database


def load_store_batches(spark: SparkSession, folder: str) -> DataFrame:
    lines = [read_table(spark, folder, name) for name in (S.CLIENT_INSERTS, S.PRODUCT_INSERTS, S.SALE_INSERTS)]
    return loading.load_store_batches(spark, _sql_store(spark, folder), *lines)


def load_sales_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = _warehouse(spark, folder, "sale-load")
    return loading.load_sales_with_quarantine(spark, warehouse, read_table(spark, folder, S.SALE_INSERTS))


def quarantine_reasons_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    return loading.quarantine_reasons_by_batch(read_table(spark, folder, S.SALE_INSERTS), read_store(spark, folder))


def refresh_payment_summary(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = _warehouse(spark, folder, "summary-refresh")
    summary_root = new_work_folder(spark, "payment-summary")
    loading.refresh_payment_summary(spark, warehouse, summary_root)
    loading.load_sales_with_quarantine(spark, warehouse, read_table(spark, folder, S.SALE_INSERTS))
    return loading.refresh_payment_summary(spark, warehouse, summary_root)


def cascade_delete_requests(spark: SparkSession, folder: str) -> DataFrame:
    out_root = new_work_folder(spark, "cascade-delete")
    return loading.cascade_delete(
        read_store(spark, folder), read_table(spark, folder, S.REMOVAL_REQUESTS), out_root
    )


def merge_sale_corrections(spark: SparkSession, folder: str) -> DataFrame:
    path = new_work_folder(spark, "sale-corrections")
    return corrections.merge_sale_corrections(spark, read_table(spark, folder, S.SALE_LINE_VERSIONS), path)


def monthly_revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    versions = read_table(spark, folder, S.SALE_LINE_VERSIONS)
    return corrections.monthly_revenue_restatements(versions, read_table(spark, folder, S.PRODUCTS))


def apply_store_feeds(spark: SparkSession, folder: str) -> DataFrame:
    lines, requests = (read_table(spark, folder, name) for name in (S.SALE_INSERTS, S.REMOVAL_REQUESTS))
    return feeds.apply_store_feeds(spark, read_store(spark, folder), lines, requests, new_work_folder(spark, "store-versions"))


def publish_valid_store(spark: SparkSession, folder: str) -> DataFrame:
    return publishing.publish_valid_store(spark, read_store(spark, folder), new_work_folder(spark, "valid-store"))


def insert_sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    return sample_rows.insert_sample_rows(spark, _sql_store(spark, folder))


def scan_relation(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.scan_relation(spark, S.SALES, read_store(spark, folder))


def _registered(spark: SparkSession, folder: str, purpose: str) -> str:
    _warehouse(spark, folder, purpose).register(spark, STORE_DATABASE)
    return STORE_DATABASE


def register_report_views(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.register_report_views(spark, _registered(spark, folder, "views"))


def register_report_functions(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.register_report_functions(spark, _registered(spark, folder, "functions"))


def export_store_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    db = _registered(spark, folder, "export")
    for sql in catalog.report_view_statements(db).values():
        spark.sql(sql)
    return catalog.export_database(spark, db, new_work_folder(spark, "export"))


def run_named_report(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.run_named_report(read_store(spark, folder), "client_purchases", client_id=1)


# Streams over the arriving sale lines (run to the end of the available input)


def _sale_line_source(folder: str) -> LineSource:
    return LineSource(folder, pattern=f"{S.SALE_INSERTS}.parque[t]")


def _stream_folders(spark: SparkSession, purpose: str) -> tuple[str, str]:
    root = new_work_folder(spark, purpose)
    return f"{root}/out", f"{root}/checkpoint"


def stream_dedup_sale_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.dedup_sale_lines(spark, _sale_line_source(folder), *_stream_folders(spark, "stream-dedup"))


def stream_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.late_arrivals(spark, _sale_line_source(folder), *_stream_folders(spark, "stream-late"))


def stream_daily_totals_late_aware(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.daily_totals_late_aware(spark, _sale_line_source(folder), *_stream_folders(spark, "stream-daily"))


def stream_hourly_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.hourly_arrivals(spark, _sale_line_source(folder), *_stream_folders(spark, "stream-hourly"))


def stream_client_purchase_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.client_purchase_counts(
        spark, _sale_line_source(folder), *_stream_folders(spark, "stream-client-counts")
    )


def stream_payment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.payment_summary(
        spark, _sale_line_source(folder), read_store(spark, folder), *_stream_folders(spark, "stream-payments")
    )


def stream_correction_delays(spark: SparkSession, folder: str) -> DataFrame:
    source = LineSource(folder, pattern=f"{S.SALE_LINE_VERSIONS}.parque[t]", schema=S.SALE_LINE_VERSIONS_SCHEMA)
    return stream_corrections.correction_delays(spark, source, *_stream_folders(spark, "stream-delays"))


def restartable_sale_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = _warehouse(spark, folder, "stream-ingest")
    checkpoint = new_work_folder(spark, "stream-ingest-checkpoint")
    return ingest.ingest_sales(spark, _sale_line_source(folder), warehouse, checkpoint)


# Models

client_segments = _store_job(learning.client_segments)
payment_method_classifier = _store_job(learning.payment_method_classifier)
daily_revenue_forecast = _store_job(learning.daily_revenue_forecast)
product_recommendations = _store_job(learning.product_recommendations)
days_to_next_purchase = _store_job(learning.days_to_next_purchase)
