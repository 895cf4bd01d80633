"""Each plan against its DuckDB statement, on generated tables and on tables with odd rows."""

import pytest
from tallyspark.plans import (
    analytics,
    catalog,
    checks,
    inserts,
    reports,
    stock,
)
from tallyspark.sources.store import read_store, read_table

from .oracle import differences, duck

STORE_PLANS = {
    "cash_sales": (reports.cash_sales, reports.CASH_SALES_SQL),
    "delivery_sales": (reports.delivery_sales, reports.DELIVERY_SALES_SQL),
    "client_purchase_counts": (reports.client_purchase_counts, reports.CLIENT_PURCHASE_COUNTS_SQL),
    "client_totals": (reports.client_totals, reports.CLIENT_TOTALS_SQL),
    "all_client_totals": (reports.all_client_totals, reports.ALL_CLIENT_TOTALS_SQL),
    "client_purchases": (reports.client_purchases, reports.CLIENT_PURCHASES_SQL),
    "all_client_purchase_histories": (reports.all_client_purchase_histories, reports.ALL_CLIENT_PURCHASE_HISTORIES_SQL),
    "payment_summary": (reports.payment_summary, reports.PAYMENT_SUMMARY_SQL),
    "check_required_fields": (checks.check_required_fields, checks.CHECK_REQUIRED_FIELDS_SQL),
    "check_domains": (checks.check_domains, checks.CHECK_DOMAINS_SQL),
    "check_phone_pattern": (checks.check_phone_pattern, checks.CHECK_PHONE_PATTERN_SQL),
    "check_lower_bounds": (checks.check_lower_bounds, checks.CHECK_LOWER_BOUNDS_SQL),
    "check_discount_range": (checks.check_discount_range, checks.CHECK_DISCOUNT_RANGE_SQL),
    "check_text_lengths": (checks.check_text_lengths, checks.CHECK_TEXT_LENGTHS_SQL),
    "check_primary_keys": (checks.check_primary_keys, checks.CHECK_PRIMARY_KEYS_SQL),
    "check_foreign_keys": (checks.check_foreign_keys, checks.CHECK_FOREIGN_KEYS_SQL),
    "validate_clients": (checks.validate_clients, checks.VALIDATE_CLIENTS_SQL),
    "validate_products": (checks.validate_products, checks.VALIDATE_PRODUCTS_SQL),
    "validate_sales": (checks.validate_sales, checks.VALIDATE_SALES_SQL),
    "data_quality_scorecard": (checks.data_quality_scorecard, checks.DATA_QUALITY_SCORECARD_SQL),
    "backdated_sales": (checks.backdated_sales, checks.BACKDATED_SALES_SQL),
    "daily_sales_totals": (analytics.daily_sales_totals, analytics.DAILY_SALES_TOTALS_SQL),
    "monthly_client_spend": (analytics.monthly_client_spend, analytics.MONTHLY_CLIENT_SPEND_SQL),
    "product_sales_ranking": (analytics.product_sales_ranking, analytics.PRODUCT_SALES_RANKING_SQL),
    "top_clients_by_net_spend": (analytics.top_clients_by_net_spend, analytics.TOP_CLIENTS_BY_NET_SPEND_SQL),
    "top_products_per_client": (analytics.top_products_per_client, analytics.TOP_PRODUCTS_PER_CLIENT_SQL),
    "client_kind_summary": (analytics.client_kind_summary, analytics.CLIENT_KIND_SUMMARY_SQL),
    "delivery_cost_by_client": (analytics.delivery_cost_by_client, analytics.DELIVERY_COST_BY_CLIENT_SQL),
    "stock_shortfall": (analytics.stock_shortfall, analytics.STOCK_SHORTFALL_SQL),
    "idle_clients": (analytics.idle_clients, analytics.IDLE_CLIENTS_SQL),
    "discount_impact_by_month": (analytics.discount_impact_by_month, analytics.DISCOUNT_IMPACT_BY_MONTH_SQL),
    "payment_mix_by_product": (analytics.payment_mix_by_product, analytics.PAYMENT_MIX_BY_PRODUCT_SQL),
    "first_and_last_purchase": (analytics.first_and_last_purchase, analytics.FIRST_AND_LAST_PURCHASE_SQL),
    "repeat_purchase_intervals": (analytics.repeat_purchase_intervals, analytics.REPEAT_PURCHASE_INTERVALS_SQL),
    "client_buying_periods": (analytics.client_buying_periods, analytics.CLIENT_BUYING_PERIODS_SQL),
    "cohort_retention": (analytics.cohort_retention, analytics.COHORT_RETENTION_SQL),
    "running_client_spend": (analytics.running_client_spend, analytics.RUNNING_CLIENT_SPEND_SQL),
    "client_rfm_scores": (analytics.client_rfm_scores, analytics.CLIENT_RFM_SCORES_SQL),
    "sales_cube": (analytics.sales_cube_kind_payment_delivery, analytics.SALES_CUBE_KIND_PAYMENT_DELIVERY_SQL),
    "product_copurchase_pairs": (analytics.product_copurchase_pairs, analytics.PRODUCT_COPURCHASE_PAIRS_SQL),
    "allocate_stock_to_sales": (stock.allocate_stock_to_sales, stock.ALLOCATE_STOCK_TO_SALES_SQL),
    "product_abc_classes": (stock.product_abc_classes, stock.PRODUCT_ABC_CLASSES_SQL),
}

LINE_PLANS = {
    "coerce_sale_inserts": (lambda s, f: inserts.coerce_sale_lines(read_table(s, f, "sale_inserts")),
                            inserts.COERCE_SALE_INSERTS_SQL),
    "coerce_product_inserts": (lambda s, f: inserts.coerce_product_lines(read_table(s, f, "product_inserts")),
                               inserts.COERCE_PRODUCT_INSERTS_SQL),
    "drop_replayed_insert_lines": (lambda s, f: inserts.drop_replayed_lines(read_table(s, f, "sale_inserts")),
                                   inserts.DROP_REPLAYED_INSERT_LINES_SQL),
    "detect_resent_batches": (lambda s, f: inserts.detect_resent_batches(read_table(s, f, "sale_inserts")),
                              inserts.DETECT_RESENT_BATCHES_SQL),
    "assign_sale_ids": (lambda s, f: inserts.assign_sale_ids(read_table(s, f, "sale_inserts"),
                                                             read_table(s, f, "store_sales")),
                        inserts.ASSIGN_SALE_IDS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", sorted(STORE_PLANS))
def test_store_plan(spark, folder, name):
    plan, sql = STORE_PLANS[name]
    only_spark, only_sql = differences(plan(read_store(spark, folder)), duck(folder), sql)
    assert not only_spark and not only_sql, (only_spark, only_sql)


@pytest.mark.parametrize("name", sorted(LINE_PLANS))
def test_line_plan(spark, folder, name):
    plan, sql = LINE_PLANS[name]
    only_spark, only_sql = differences(plan(spark, folder), duck(folder), sql)
    assert not only_spark and not only_sql, (only_spark, only_sql)
