"""Dense numbering and rank counts against brute force, with a hot group and odd partitions."""

import random

from pyspark.sql import functions as F

from tallyspark.operators.sequence import number_rows, rows_strictly_before


def rows_with_hot_key(n=3000, seed=7):
    rng = random.Random(seed)
    # Group 1 holds about a third of the rows.
    return [(1 if rng.random() < 0.34 else rng.randint(2, 60), rng.randint(0, 50), i) for i in range(n)]


def test_number_rows_global_is_dense_and_ordered(spark):
    data = rows_with_hot_key()
    df = spark.createDataFrame(data, "g long, v long, id long").repartition(5)
    out = number_rows(df, [F.col("v").asc(), F.col("id").desc()], start=100, name="n").collect()
    expected = sorted(data, key=lambda r: (r[1], -r[2]))
    got = sorted(out, key=lambda r: r.n)
    assert [r.n for r in got] == list(range(100, 100 + len(data)))
    assert [r.id for r in got] == [r[2] for r in expected]


def test_number_rows_per_group_restarts_at_one(spark):
    data = rows_with_hot_key()
    df = spark.createDataFrame(data, "g long, v long, id long").repartition(3)
    out = number_rows(df, [F.col("v").asc(), F.col("id").asc()], partition_by=["g"], name="n").collect()
    groups = {}
    for g, v, i in sorted(data, key=lambda r: (r[0], r[1], r[2])):
        groups.setdefault(g, []).append(i)
    expected = {(g, i): k + 1 for g, ids in groups.items() for k, i in enumerate(ids)}
    assert {(r.g, r.id): r.n for r in out} == expected


def test_rows_strictly_before_counts_smaller_values(spark):
    data = [(v,) for v in [5, 1, 5, 3, 3, 3, 9, 1, 7]]
    df = spark.createDataFrame(data, "v long")
    got = {r.v: r.before for r in rows_strictly_before(df, "v").collect()}
    values = [d[0] for d in data]
    assert got == {v: sum(1 for x in values if x < v) for v in set(values)}


def test_max_of_earlier_against_brute_force(spark):
    rng = random.Random(3)
    data = [(i, None if rng.random() < 0.1 else rng.randint(0, 1000)) for i in rng.sample(range(10_000), 2000)]
    df = spark.createDataFrame(data, "k long, v long").repartition(6)
    from tallyspark.operators.sequence import max_of_earlier

    got = {r.k: r.earlier_max for r in max_of_earlier(df, "k", "v").collect()}
    ordered = sorted(data)
    expected, running = {}, None
    for k, v in ordered:
        expected[k] = running
        if v is not None:
            running = v if running is None else max(running, v)
    assert got == expected
