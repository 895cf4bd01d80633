"""Tables in which few rows repeat are shuffled before they are grouped, so no reading task holds them."""

import re

import pytest

from tallyspark.operators import quality
from tallyspark.operators.relational import left_join_chain
from tallyspark.plans import analytics, checks, inserts, pricing, reports
from tallyspark.plans.catalog import report_view_statements
from tallyspark.sources.store import read_store, read_table


def groups_where_read(frame, column: str) -> bool:
    """Whether rows of the table that has ``column`` are grouped or sorted in the tasks that read them."""
    lines = frame._jdf.queryExecution().executedPlan().toString().splitlines()
    scans = [i for i, line in enumerate(lines) if "FileScan" in line and re.search(rf"\b{column}#", line)]
    assert scans
    for scan in scans:
        shuffle = max(i for i in range(scan) if "Exchange" in lines[i])
        if any(re.search("Aggregate|Sort", line) for line in lines[shuffle + 1 : scan]):
            return True
    return False


@pytest.mark.parametrize(
    "job",
    [
        reports.delivery_sales,
        reports.all_client_totals,
        reports.client_purchase_history_by_name,
        checks.validate_sales,
        analytics.client_buying_periods,
        analytics.sales_cube_kind_payment_delivery,
    ],
)
def test_sales_are_not_grouped_where_they_are_read(spark, data_dir, job):
    assert not groups_where_read(job(read_store(spark, f"{data_dir}/sf0.001")), "sale_id")


def test_valued_sales_are_not_grouped_where_they_are_read(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    frame = pricing.sales_at_listed_price(read_store(spark, folder), read_table(spark, folder, "product_inserts"))
    assert not groups_where_read(frame, "sale_id")


def test_insert_lines_are_not_grouped_where_they_are_read(spark, data_dir):
    lines = inserts.first_copies(read_table(spark, f"{data_dir}/sf0.001", "sale_inserts"))
    assert not groups_where_read(lines, "line_no")


def test_report_views_deal_sales_out_first(spark, data_dir):
    read_store(spark, f"{data_dir}/sf0.001").sales.createOrReplaceTempView("store_sales")
    source = re.search(r"\(SELECT DISTINCT \* FROM \(SELECT .*?store_sales\)\)", report_view_statements("shop")["delivery_sales"])
    assert not groups_where_read(spark.sql(source[0][1:-1].replace("shop.", "")), "sale_id")


def test_every_row_of_a_reused_id_is_found(spark, edge):
    twice = edge.sales.filter("sale_id = 1")
    store = type(edge)(edge.clients, edge.products, edge.sales.union(twice).union(edge.sales.filter("sale_id = 2").selectExpr("sale_id", "sale_date", "client_id", "product_id", "quantity + 1", "discount", "payment_method", "delivery_needed", "delivery_cost")))
    found = {(r.sale_id, r.quantity, r.copies) for r in checks.validate_sales(store).collect() if "primary_key" in r.violations}
    assert found == {(1, 2, 2), (2, 1, 1), (2, 2, 1)}


@pytest.mark.parametrize("job", [reports.client_purchase_history_by_name, reports.delivery_sales])
def test_sales_are_not_sorted_to_find_their_client_or_product(spark, data_dir, job):
    plan = job(read_store(spark, f"{data_dir}/sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ShuffledHashJoin") >= 2
    assert "SortMergeJoin [client_id" not in plan and "SortMergeJoin [product_id" not in plan


def test_checked_sales_are_shuffled_only_by_their_id(spark, data_dir):
    plan = checks.validate_sales(read_store(spark, f"{data_dir}/sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange hashpartitioning\((\w+)#", plan) == ["sale_id"]


def test_only_sales_that_break_a_rule_are_shuffled_whole(spark, data_dir):
    plan = checks.validate_sales(read_store(spark, f"{data_dir}/sf0.001"))._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    shuffle = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(sale_id#" in line)
    assert any("Filter" in line and "_pk_broken" in line for line in lines[shuffle:])
    assert "Window" not in plan


def test_many_broken_ids_are_found_like_few(spark, edge, monkeypatch):
    store = type(edge)(edge.clients.filter("client_id > 2"), edge.products, edge.sales.union(edge.sales.filter("sale_id < 5")))
    few = sorted(checks.validate_sales(store).collect(), key=str)
    monkeypatch.setattr(quality, "_MOST_IDS_HELD", 0)
    monkeypatch.setattr(quality, "_IDS_PER_TASK", 3)
    many = checks.validate_sales(store)
    assert "ShuffledHashJoin" in many._jdf.queryExecution().executedPlan().toString()
    assert few and sorted(many.collect(), key=str) == few


def test_views_do_not_sort_sales_to_find_their_client_or_product():
    statements = report_view_statements("shop")
    assert all("SHUFFLE_HASH(c, p)" in statements[name] for name in ("cash_sales", "delivery_sales"))


def test_dated_sales_are_shuffled_once_to_find_their_price(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    frame = pricing.sales_at_listed_price(read_store(spark, folder), read_table(spark, folder, "product_inserts"))
    lines = frame._jdf.queryExecution().executedPlan().toString().splitlines()
    assert sum("Exchange hashpartitioning" in line for line in lines[: next(i for i, x in enumerate(lines) if "FileScan" in x)]) == 1


def test_histories_drop_repeated_sales_and_keep_lines_of_different_products(spark, edge):
    # a second product row with the same id and name, at another price
    other = edge.products.filter("product_id = 1").selectExpr("product_id", "product_name", "price + 1", "stock_quantity")
    store = type(edge)(edge.clients, edge.products.union(edge.products).union(other), edge.sales.union(edge.sales))
    found = sorted((r.client_id, r.seq, r.sale_id) for r in reports.all_client_purchase_histories(store).collect() if r.client_id in (1, 2))
    assert found == [(1, 1, 1), (1, 2, 1), (1, 3, 14), (1, 4, 5), (1, 5, 9), (2, 1, 2), (2, 2, 6), (2, 3, 10), (2, 4, 15), (2, 5, 15)]


def test_every_client_is_kept_with_its_sales_and_prices(spark, edge):
    frame = left_join_chain(edge.clients.select("client_id", "company_name"), edge.sales, edge.products.select("product_id", "price"))
    assert frame.columns == ["product_id", "client_id", "company_name", *[c for c in edge.sales.columns if c not in ("product_id", "client_id")], "price"]
    found = {(r.client_id, r.sale_id, r.product_id, r.price is None) for r in frame.collect()}
    assert (5, None, None, True) in found and (1, 13, None, True) in found and (2, 15, 1, False) in found
