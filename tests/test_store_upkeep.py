"""Laws of the jobs that correct, publish and allocate the store, on small tables."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyspark import schema as S
from tallyspark.functions.text import normalize_name
from tallyspark.operators.sequence import running_total
from tallyspark.plans import checks, corrections, publishing, reports, stock
from tallyspark.sources.store import Store, read_store, read_table

from .conftest import SEED_CLIENTS, SEED_PRODUCTS, make_store


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_running_total_spans_partitions(spark):
    rows = [(None if i % 7 == 0 else "hot", i, i % 5) for i in range(500)]
    frame = spark.createDataFrame(rows, "k string, i int, v int").repartition(8)
    want, sums = {}, {}
    for k, i, v in rows:
        sums[k] = sums.get(k, 0) + v
        want[i] = sums[k]
    assert {r.i: r.total for r in running_total(frame, "v", ["i"], ["k"], "total").collect()} == want


def test_stock_is_served_in_date_order(spark):
    day = dt.date(2024, 1, 1)
    products = [(1, "a", Decimal(1), 5), (1, "b", Decimal(1), 3), (2, "c", Decimal(1), -1)]
    sold = [(3, None, 1, 4), (2, day, 1, 2), (1, day, 1, 2), (4, day, 2, 1), (5, day, 9, 1), (6, day, None, 1), (7, day, 1, 0)]
    sales = [(i, d, 1, p, q, None, S.CASH, True, None) for i, d, p, q in sold]
    found = stock.allocate_stock_to_sales(make_store(spark, SEED_CLIENTS, products, sales + sales[:1]))
    assert {r.sale_id: (r.filled_units, r.missing_units) for r in found.collect()} == {
        1: (2, 0), 2: (2, 0), 3: (1, 3), 4: (0, 1), 5: (0, 1),
    }


def test_products_without_revenue_have_no_class(spark):
    assert stock.product_abc_classes(make_store(spark, SEED_CLIENTS, SEED_PRODUCTS, [])).collect() == []


def test_corrections_merge_in_any_order(spark, data_dir, scratch):
    versions = read_table(spark, f"{data_dir}/odd", S.SALE_LINE_VERSIONS)
    at_once = _rows(corrections.merge_sale_corrections(spark, versions, f"{scratch}/once"))
    for part in (2, 0, 1, 2, 0):
        found = corrections.merge_sale_corrections(spark, versions.filter(F.col("batch_id") % 3 == part), f"{scratch}/parts")
    assert _rows(found) == at_once
    held = spark.read.parquet(f"{scratch}/parts").count()
    assert _rows(corrections.merge_sale_corrections(spark, versions, f"{scratch}/parts")) == at_once
    assert spark.read.parquet(f"{scratch}/parts").count() == held


def test_published_store_breaks_no_rule(spark, data_dir, scratch):
    store = read_store(spark, f"{data_dir}/odd")
    verdicts = publishing.publish_valid_store(spark, store, scratch)
    valid = Store(*(spark.read.schema(S.SCHEMAS[t]).parquet(f"{scratch}/{t}") for t in S.STORED_TABLES))
    for check in (
        checks.check_required_fields, checks.check_domains, checks.check_phone_pattern, checks.check_lower_bounds,
        checks.check_discount_range, checks.check_text_lengths, checks.check_primary_keys, checks.check_foreign_keys,
    ):
        assert check(valid).count() == 0, check.__name__
    for table in S.STORED_TABLES:
        assert valid.table(table).count() == verdicts.filter(f"table_name = '{table}' and status = 'kept'").count() > 0
        quarantined = spark.read.parquet(f"{scratch}/quarantine/{table}")
        assert quarantined.filter("size(violations) = 0").count() == 0
        assert quarantined.count() + valid.table(table).count() == store.table(table).distinct().count()


def test_history_by_name_ignores_spelling(spark, data_dir):
    store = read_store(spark, f"{data_dir}/odd")
    every = reports.client_purchase_history_by_name(store)
    name = store.clients.filter("client_id = 1 and company_name is not null").first().company_name
    found = reports.client_purchase_history_by_name(store, f"  {name.upper()} ")
    assert _rows(found) == _rows(every.filter(F.col("name_key") == normalize_name(name)))
    own = found.filter("client_id = 1").drop("name_key", "client_id")
    assert _rows(own) == _rows(reports.client_purchases(store, 1))
    assert reports.client_purchase_history_by_name(store, "no such company").count() == 0
