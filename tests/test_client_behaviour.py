"""Who buys when and what next: periods, sequences, intervals, and buyers in any period."""

import datetime as dt
import itertools
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tallyspark import schema as S
from tallyspark.plans import buyers, sequences
from tallyspark.sources.store import Store, read_store

from .conftest import SEED_CLIENTS, SEED_PRODUCTS, make_store

START = dt.date(2024, 1, 1)


def sales_of(spark, rows):
    """A store with one sale for each (client, day number, product)."""
    day = lambda d: None if d is None else START + dt.timedelta(d)
    sales = [(i, day(d), c, p, 1, None, S.CASH, True, None) for i, (c, d, p) in enumerate(rows)]
    return make_store(spark, SEED_CLIENTS, SEED_PRODUCTS, sales)


def bought_in_order(history, wanted):
    """Whether the products can be found on later and later days of a {day: products} history."""
    after = -1
    for product in wanted:
        days = [d for d, products in history.items() if d > after and product in products]
        if not days:
            return False
        after = min(days)
    return True


def test_sequences_equal_those_of_a_plain_search(spark):
    chance = random.Random(4)
    rows = [(c, chance.randrange(12), chance.choice([1, 1, 2, 3, 4 + c])) for c in range(25) for _ in range(chance.randint(1, 9))]
    rows += [(1, d, p) for d in range(12) for p in (1, 2, 3)] + rows[:9] + [(None, 1, 1), (30, None, 1), (31, 2, None)]
    histories = defaultdict(lambda: defaultdict(set))
    for c, d, p in rows:
        if None not in (c, d, p):
            histories[c][d].add(p)
    least = 0.2 * len(histories)
    expected, length = {}, 2
    while length == 2 or any(len(s) == length - 1 for s in expected):
        for wanted in itertools.product((1, 2, 3), repeat=length):
            count = sum(bought_in_order(h, wanted) for h in histories.values())
            if count >= least:
                expected[wanted] = count
        length += 1
    found = sequences.frequent_purchase_sequences(sales_of(spark, rows), least_percent=20).collect()
    assert {tuple(r.products): r.clients for r in found} == expected and any(len(s) > 2 for s in expected)


def test_no_sequences_without_purchases(spark):
    assert sequences.frequent_purchase_sequences(sales_of(spark, [])).count() == 0
    assert sequences.frequent_purchase_sequences(sales_of(spark, [(1, 1, 1)])).count() == 0


def test_any_period_is_answered_from_daily_summaries(spark, data_dir, scratch):
    sales = read_store(spark, f"{data_dir}/sf0.01").sales
    buyers.add_daily_buyers(sales, scratch + "/daily")
    day = lambda text: dt.date.fromisoformat(text)
    periods = [("2022-01-01", "2022-01-01"), ("2022-03-05", "2023-08-17"), ("2024-12-30", "2026-01-01"), ("2019-01-01", "2019-05-01"), ("2023-01-02", "2023-01-01")]
    periods = [(day(a), day(b)) for a, b in periods]
    for r in buyers.distinct_buyers(spark, scratch + "/daily", periods).collect():
        exact = sales.filter(F.col("sale_date").between(r.period_start, r.period_end)).select("client_id").dropna().distinct().count()
        assert abs(r.clients - exact) <= 0.05 * exact
    by_default = buyers.distinct_buyers(spark, scratch + "/daily").collect()
    assert len(by_default) == 36 + 12 + 3 + 1


def test_a_days_sales_change_only_that_days_summary(spark, scratch):
    path = scratch + "/daily"
    first = sales_of(spark, [(c, d, 1) for c in range(20) for d in range(3)]).sales
    buyers.add_daily_buyers(first, path)
    counts = lambda: {r[0]: r[1] for r in buyers.daily_buyers(spark, path).select("sale_date", F.hll_sketch_estimate("buyers")).collect()}
    before = counts()
    for _ in range(2):  # the second load repeats the first
        buyers.add_daily_buyers(sales_of(spark, [(c, 1, 1) for c in range(10, 30)]).sales, path)
    assert before == {START + dt.timedelta(d): 20 for d in range(3)}
    assert counts() == before | {START + dt.timedelta(1): 30}
