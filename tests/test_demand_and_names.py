"""Shifts in demand, and names a typing error or two apart."""

import datetime as dt

import numpy as np

from tallyspark import schema as S
from tallyspark.operators.similarity import similar_texts
from tallyspark.plans import demand

from .conftest import SEED_CLIENTS, SEED_PRODUCTS, make_store

START = dt.date(2023, 1, 1)
DAYS = 500


def store_of(spark, units):
    """One sale for each product and day with units, from {product: units by day}."""
    rows = [(START + dt.timedelta(d), p, int(u)) for p, series in units.items() for d, u in enumerate(series) if u > 0]
    sales = [(i, day, 1, p, u, None, S.CASH, True, None) for i, (day, p, u) in enumerate(rows)]
    return make_store(spark, SEED_CLIENTS, SEED_PRODUCTS, sales + sales[:3])


def test_shifts_are_found_and_steady_products_have_none(spark):
    chance = np.random.default_rng(2)
    days = np.arange(DAYS)
    season = 1 + 0.4 * np.sin(days / 40) + days / DAYS  # shared by all
    units, shifted = {}, {}
    for product in range(90):
        level = np.full(DAYS, 12.0)
        if product % 3:
            shifted[product] = int(chance.integers(60, DAYS - 60))
            level[shifted[product]:] *= 2 if product % 3 == 1 else 0.5
        units[product] = chance.poisson(level * season)
    units[0][200] += 50_000  # a single unusual day
    found = demand.demand_change_points(store_of(spark, units)).collect()
    days_of = {p: [(r.shift_date - START).days for r in found if r.product_id == p] for p in units}
    hit = [any(abs(day - at) <= 7 for day in days_of[p]) for p, at in shifted.items()]
    assert np.mean(hit) >= 0.95
    assert np.mean([bool(days_of[p]) for p in units if p not in shifted]) <= 0.05
    for r in found:
        if len(days_of[r.product_id]) == 1:
            series, at = units[r.product_id], (r.shift_date - START).days
            assert np.isclose(r.units_before, series[:at].mean()) and np.isclose(r.units_after, series[at:].mean())


def test_demand_without_sales(spark):
    assert demand.demand_change_points(store_of(spark, {})).count() == 0
    assert demand.demand_change_points(store_of(spark, {1: [5]})).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_similar_texts_equal_those_by_comparing_all(spark):
    chance = np.random.default_rng(5)
    texts = ["", "a", "ab", "ba", "abc", "𝒳б", "𝒳в", "фірма", "фріма", "фірм", "фірма «б»", "x" * 300, "x" * 299 + "y", "x" * 298]
    for _ in range(150):
        base = list(chance.choice(texts))
        for _ in range(chance.integers(0, 4)):
            base.insert(chance.integers(0, len(base) + 1), chance.choice(list("абx")))
        texts.append("".join(base))
    expected = {(a, b, edits(a, b)) for a in set(texts) for b in set(texts) if a < b and abs(len(a) - len(b)) <= 2}
    frame = spark.createDataFrame([(t,) for t in [*texts, None, None]], "name string")
    found = [tuple(r) for r in similar_texts(frame, "name").collect()]
    assert len(found) == len(set(found)) and set(found) == {p for p in expected if p[2] <= 2}


def test_numbers_of_texts_are_never_broadcast(spark):
    plan = similar_texts(spark.createDataFrame([("фірма",), ("фірми",)], "name string"), "name")
    lines = plan._jdf.queryExecution().executedPlan().toString().splitlines()
    matched = [line for line in lines if "Join [place" in line]
    assert matched and all("SortMergeJoin" in line for line in matched)
