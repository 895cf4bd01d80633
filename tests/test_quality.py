"""Rule boundaries: each accepted value passes, each rejected value names its rule."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tallyspark import schema as S
from tallyspark.operators import quality as Q
from tallyspark.plans import checks

from .conftest import SEED_CLIENTS, SEED_PRODUCTS, SEED_SALES, make_store

VALID_CLIENT = SEED_CLIENTS[0]
VALID_PRODUCT = SEED_PRODUCTS[0]
VALID_SALE = SEED_SALES[0]


def client_with(**changes):
    row = dict(zip(S.CLIENTS_SCHEMA.fieldNames(), VALID_CLIENT))
    row.update(changes)
    return tuple(row.values())


def violations_of(spark, table, row):
    df = spark.createDataFrame([row], S.SCHEMAS[table])
    out = Q.validate(df, table).collect()
    return out[0].violations if out else []


@pytest.mark.parametrize(
    "changes, expected",
    [
        ({"company_name": ""}, []),
        ({"company_name": "Ї" * 100}, []),
        ({"company_name": "Ї" * 100 + "   "}, []),
        ({"company_name": None}, ["not_null"]),
        ({"company_name": "Ї" * 101}, ["length"]),
        ({"company_name": "Ї" * 100 + "\t"}, ["length"]),
        ({"legal_or_physical": S.NATURAL_PERSON}, []),
        ({"legal_or_physical": "юридична"}, ["domain"]),
        ({"legal_or_physical": S.NATURAL_PERSON + " "}, ["domain"]),
        ({"legal_or_physical": None}, ["not_null"]),
        ({"phone": None}, []),
        ({"phone": "0" * 10}, []),
        ({"phone": "1" * 15}, []),
        ({"phone": "+" + "1" * 14}, []),
        ({"phone": "1" * 9}, ["pattern"]),
        ({"phone": "050-123-4567"}, ["pattern"]),
        ({"phone": "0501234567\n"}, ["pattern"]),
        ({"phone": "+" + "1" * 15}, ["length"]),
        ({"account_number": "UA" + "1" * 19}, ["length"]),
    ],
)
def test_client_rules(spark, changes, expected):
    assert violations_of(spark, S.CLIENTS, client_with(**changes)) == expected


@pytest.mark.parametrize(
    "row, expected",
    [
        ((1, "x", D("0.01"), 0), []),
        ((1, "x", D("99999999.99"), 5), []),
        ((1, "x", D("0.00"), 5), ["lower_bound"]),
        ((1, "x", D("1.00"), -1), ["lower_bound"]),
        ((1, "x", None, 5), ["not_null"]),
        ((1, None, D("1.00"), None), ["not_null"]),
    ],
)
def test_product_rules(spark, row, expected):
    assert violations_of(spark, S.PRODUCTS, row) == expected


def sale_with(**changes):
    row = dict(zip(S.SALES_SCHEMA.fieldNames(), VALID_SALE))
    row.update(changes)
    return tuple(row.values())


@pytest.mark.parametrize(
    "changes, expected",
    [
        ({"discount": None}, []),
        ({"discount": D("3.00")}, []),
        ({"discount": D("20.00")}, []),
        ({"discount": D("2.99")}, ["range"]),
        ({"discount": D("20.01")}, ["range"]),
        ({"discount": D("0.00")}, ["range"]),
        ({"quantity": 1}, []),
        ({"quantity": 0}, ["lower_bound"]),
        ({"quantity": None}, ["not_null"]),
        ({"delivery_cost": None}, []),
        ({"delivery_cost": D("-0.01")}, ["lower_bound"]),
        ({"delivery_needed": False, "delivery_cost": D("9.00")}, []),
        ({"payment_method": "card"}, ["domain"]),
        ({"payment_method": None}, ["not_null"]),
        ({"sale_date": dt.date(2024, 2, 29)}, []),
        ({"sale_date": None, "quantity": 0}, ["lower_bound", "not_null"]),
    ],
)
def test_sale_rules(spark, changes, expected):
    assert violations_of(spark, S.SALES, sale_with(**changes)) == expected


def test_keys_and_references(spark):
    clients = list(SEED_CLIENTS) + [SEED_CLIENTS[0]]
    sales = list(SEED_SALES) + [
        sale_with(sale_id=20, client_id=999),
        sale_with(sale_id=21, product_id=None),
        sale_with(sale_id=2),
    ]
    store = make_store(spark, clients, SEED_PRODUCTS, sales)
    pk = {(r.table_name, r.row_id): (r.rows, r.versions) for r in checks.check_primary_keys(store).collect()}
    assert pk == {(S.CLIENTS, 1): (2, 1), (S.SALES, 2): (2, 2)}
    fk = [(r.sale_id, r.column_name, r.missing_id, r.bad_rows) for r in checks.check_foreign_keys(store).collect()]
    assert fk == [(20, "client_id", 999, 1)]
    v = {r.sale_id: r.violations for r in checks.validate_sales(store).collect()}
    assert v == {20: ["foreign_key"], 2: ["primary_key"]}
    clients_v = checks.validate_clients(store).collect()
    assert [(r.client_id, r.copies, r.violations) for r in clients_v] == [(1, 2, ["primary_key"])]


def test_scorecard_counts_every_rule(spark):
    sales = list(SEED_SALES) + [sale_with(sale_id=30, quantity=0), sale_with(sale_id=30, quantity=0)]
    store = make_store(spark, SEED_CLIENTS, SEED_PRODUCTS, sales)
    card = {(r.table_name, r.rule): (r.broken_rows, r.total_rows) for r in checks.data_quality_scorecard(store).collect()}
    assert len(card) == sum(len(v) for v in Q.RULE_NAMES.values())
    assert card[(S.SALES, "lower_bound")] == (2, 12)
    assert card[(S.SALES, "primary_key")] == (2, 12)
    assert card[(S.CLIENTS, "pattern")] == (0, 4)


def test_single_rule_checks_report_values(spark):
    products = list(SEED_PRODUCTS) + [(11, "y", D("0.00"), -1)]
    store = make_store(spark, SEED_CLIENTS, products, SEED_SALES)
    rows = {(r.column_name, r.bad_value) for r in checks.check_lower_bounds(store).collect()}
    assert rows == {("price", "0.00"), ("stock_quantity", "-1")}
