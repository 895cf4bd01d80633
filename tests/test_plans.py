"""Physical plans: no Cartesian products or per-row Python, filters reach the Parquet scan."""

import pytest

from tallyspark.plans import analytics, checks, reports
from tallyspark.sources.store import read_store

PLANS = {
    "cash_sales": reports.cash_sales,
    "delivery_sales": reports.delivery_sales,
    "client_purchase_counts": reports.client_purchase_counts,
    "client_totals": reports.client_totals,
    "client_purchases": reports.client_purchases,
    "payment_summary": reports.payment_summary,
    "all_client_totals": reports.all_client_totals,
    "validate_sales": checks.validate_sales,
    "daily_sales_totals": analytics.daily_sales_totals,
    "top_products_per_client": analytics.top_products_per_client,
    "sales_cube": analytics.sales_cube_kind_payment_delivery,
    "product_copurchase_pairs": analytics.product_copurchase_pairs,
}

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def store(spark, data_dir):
    return read_store(spark, f"{data_dir}/sf0.01")


@pytest.mark.parametrize("name", sorted(PLANS))
def test_no_cartesian_or_row_python(store, name):
    plan = physical(PLANS[name](store))
    assert not [f for f in FORBIDDEN if f in plan]


def test_filters_reach_the_scan(store):
    assert "EqualTo(payment_method" in physical(reports.cash_sales(store))
    plan = physical(reports.client_totals(store, 1))
    assert plan.count("EqualTo(client_id,1)") >= 2


def test_top_k_per_client_is_cut_before_the_shuffle(store):
    assert "WindowGroupLimit" in physical(analytics.top_products_per_client(store))


def test_scans_read_only_the_columns_used(store):
    plan = physical(analytics.first_and_last_purchase(store))
    assert "ReadSchema: struct<sale_date:date,client_id:bigint>" in plan
