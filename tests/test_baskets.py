"""Products often bought together, in small and in very large baskets."""

import datetime as dt
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallyspark.operators import baskets


@pytest.mark.parametrize("least", [1, 2, 5])
def test_pairs_equal_those_by_pairing_every_basket(spark, monkeypatch, least):
    monkeypatch.setattr(baskets, "BLOCK", 1500)
    monkeypatch.setattr(baskets, "COMMON_BLOCK", 300)
    chance = np.random.default_rng(3)
    rows, expected = set(), Counter()
    for day in range(40):
        for client, size in ((1, 60), (2, 45), (3, 4), (4, 2)):
            # product 1 is in nearly every basket, the first few products are in many
            products = {1} | {int(p) for p in chance.integers(1, 400 if client < 3 else 12, size)}
            rows |= {(client, dt.date(2024, 1, 1) + dt.timedelta(day), p) for p in products}
            expected.update(combinations(sorted(products), 2))
    items = spark.createDataFrame(sorted(rows), "client_id long, sale_date date, product_id long")
    found = baskets.pairs_in_baskets(items, least).collect()
    assert len(found) == len({(r.product_a, r.product_b) for r in found})
    assert {(r.product_a, r.product_b): r.baskets for r in found} == {p: n for p, n in expected.items() if n >= least}


def test_large_baskets_are_not_paired_outright(spark):
    """Products of one client's 20 days, each in five large baskets at most: few are filed together."""
    chance = np.random.default_rng(4)
    lists = [(p, sorted(int(b) for b in chance.choice(1000, 5, replace=False))) for p in range(2000)]
    filed = baskets._filed(spark.createDataFrame(lists, "product_id long, _baskets array<long>"), 5)
    assert filed.count() == len(lists)
    assert filed.groupBy("_b0", "_b1", "_b2").count().filter("count > 1").count() <= 2
