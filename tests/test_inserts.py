"""Coercion of raw lines, replay removal, resent batches and id assignment."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tallyspark import schema as S
from tallyspark.plans import inserts

T0 = dt.datetime(2024, 3, 1, 10, 0, 0)


def sale_line(batch, line, sale_date="2024-02-29", quantity=1, discount=5.0, cost=1.0, received=T0, client=1):
    return (batch, line, received, sale_date, client, 1, quantity, discount, "готівковий", True, cost)


def coerce_one(spark, **kw):
    df = spark.createDataFrame([sale_line(1, 1, **kw)], S.SALE_INSERTS_SCHEMA)
    return inserts.coerce_sale_lines(df).collect()[0]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("2024-02-29", dt.date(2024, 2, 29)),
        ("  2024-02-29\t", dt.date(2024, 2, 29)),
        ("2024-02-30", None),
        ("29.02.2024", None),
        ("2024/02/29", None),
        ("20240229", None),
        ("2024-2-9", None),
        ("2024-02-29 10:00", None),
        ("", None),
    ],
)
def test_dates_must_be_iso(spark, raw, expected):
    row = coerce_one(spark, sale_date=raw)
    assert row.sale_date == expected
    assert ("sale_date" in row.coercion_failures) == (expected is None)


@pytest.mark.parametrize(
    "raw, expected",
    [(2.995, D("3.00")), (20.005, D("20.01")), (12.345, D("12.35")), (0.0, D("0.00")), (999.994, D("999.99")),
     (999.995, None), (-5.0, D("-5.00"))],
)
def test_discounts_round_half_away_from_zero(spark, raw, expected):
    row = coerce_one(spark, discount=raw)
    assert row.discount == expected
    assert row.coercion_failures == ([] if expected is not None else ["discount"])


def test_quantity_outside_int_fails(spark):
    row = coerce_one(spark, quantity=2**31, discount=None, cost=None)
    assert row.quantity is None and row.coercion_failures == ["quantity"]


@pytest.mark.parametrize(
    "price, expected",
    [(0.004, D("0.00")), (0.005, D("0.01")), (19.995, D("20.00")), (99999999.99, D("99999999.99")), (100000000.0, None)],
)
def test_product_prices(spark, price, expected):
    df = spark.createDataFrame([(1, 1, T0, "x", price, 5)], S.PRODUCT_INSERTS_SCHEMA)
    row = inserts.coerce_product_lines(df).collect()[0]
    assert row.price == expected
    assert row.coercion_failures == ([] if expected is not None else ["price"])


def test_replayed_lines_count_once(spark):
    rows = [sale_line(1, 1), sale_line(1, 1), sale_line(1, 2), sale_line(2, 1)]
    out = {(r.batch_id, r.line_no): r.copies for r in inserts.drop_replayed_lines(
        spark.createDataFrame(rows, S.SALE_INSERTS_SCHEMA)).collect()}
    assert out == {(1, 1): 2, (1, 2): 1, (2, 1): 1}


def test_resent_batches_against_brute_force(spark):
    later = T0 + dt.timedelta(hours=5)
    rows = [
        sale_line(1, 1, quantity=2), sale_line(1, 2, quantity=3),
        sale_line(2, 1, quantity=2, received=later), sale_line(2, 2, quantity=3, received=later),
        sale_line(3, 1, quantity=2, received=later), sale_line(3, 2, quantity=4, received=later),
        sale_line(4, 1, quantity=2, received=later),
        sale_line(5, 1, quantity=2, received=later), sale_line(5, 2, quantity=3, received=later),
        sale_line(5, 2, quantity=3, received=later),
        # NULL in a different column must not make two lines equal.
        sale_line(6, 1, discount=None, cost=1.0), sale_line(7, 1, discount=1.0, cost=None, received=later),
    ]
    df = spark.createDataFrame(rows, S.SALE_INSERTS_SCHEMA)
    got = {(r.batch_id, r.original_batch_id, r.lines) for r in inserts.detect_resent_batches(df).collect()}
    assert got == {(2, 1, 2), (5, 1, 2)}


def test_sale_ids_continue_the_stored_sequence(spark):
    rows = [sale_line(b, ln, received=T0 + dt.timedelta(minutes=m)) for b, ln, m in
            [(9, 2, 0), (9, 1, 0), (3, 1, 5), (3, 1, 5), (1, 1, 9)]]
    lines = spark.createDataFrame(rows, S.SALE_INSERTS_SCHEMA).repartition(3)
    sales = spark.createDataFrame([(41, None, None, None, None, None, None, None, None)], S.SALES_SCHEMA)
    out = sorted((r.sale_id, r.batch_id, r.line_no) for r in inserts.assign_sale_ids(lines, sales).collect())
    assert out == [(42, 9, 1), (43, 9, 2), (44, 3, 1), (45, 3, 1), (46, 1, 1)]


def test_client_lines_fit_limits_only_by_trailing_spaces(spark):
    rows = [(1, 1, T0, "Ї" * 100 + "  ", "Юридична", None, "0501234567", None, "UA" + "1" * 19)]
    lines = spark.createDataFrame(rows, S.CLIENT_INSERTS_SCHEMA)
    clients = spark.createDataFrame([(7, "a", "Юридична", None, None, None, None)], S.CLIENTS_SCHEMA)
    row = inserts.client_rows_from_lines(lines, clients).collect()[0]
    assert row.client_id == 8
    assert row.company_name == "Ї" * 100
    assert row.account_number == "UA" + "1" * 19
