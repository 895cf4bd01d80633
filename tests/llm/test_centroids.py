import hashlib
import math
import random

from tallyspark.llm import centroids


def table(spark, rows):
    rows = [(i, v, 3, "x") for i, v in rows]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int, vector string")


def plain(rows, clusters, rounds, seed):
    """The same clustering by comparing all distances, in Python's integers."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in first[:clusters]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min((distance(v, c), number) for number, c in enumerate(centres))[::-1]
    for _ in range(rounds):
        members = [[] for _ in centres]
        for _, v in kept:
            members[nearest(v)[0]].append(v)
        centres = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centres)]
    return sorted((i, *nearest(v)) for i, v in kept), centres


def test_clusters_equal_those_by_distance(spark):
    chance = random.Random(3)
    rows = [(i, [chance.gauss(i % 5, 1) for _ in range(4)]) for i in range(300)]
    rows += [(1000 + i, [chance.choice([-1.0, 0.0, 1.0]) for _ in range(4)]) for i in range(200)]  # many ties
    rows += [rows[0]] * 50
    odd = [(1, None), (2, []), (3, [1.0] * 5), (4, [1.0, None, 0.0, 0.0]), (5, [math.nan] * 4), (6, [math.inf, 0.0, 0.0, 0.0]), (7, [1e9] * 4)]
    assigned, centres = centroids.cluster_vectors(table(spark, rows + odd), clusters=12, rounds=4, dimensions=4)
    expected, expected_centres = plain(rows, 12, 4, 2)
    assert sorted((r.id, r.cluster, r.distance) for r in assigned.collect()) == expected
    assert centres.tolist() == expected_centres

    summed = centroids.with_inertia(assigned, centres).collect()
    for r in summed:
        assert r.cluster_inertia == sum(d for _, c, d in expected if c == r.cluster)
        assert r.inertia == sum(d for _, _, d in expected)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, expected_centres[r.cluster])).encode()).hexdigest()


def test_equal_centroids_leave_the_second_one_empty(spark):
    rows = [(i, [1.0, 2.0]) for i in range(3)] + [(9, [8.0, 8.0])]
    assigned, centres = centroids.cluster_vectors(table(spark, rows), clusters=40, dimensions=2)
    assert sorted((r.id, r.cluster, r.distance) for r in assigned.collect()) == plain(rows, 40, 5, 2)[0]
    assert len(centres) == 4


def test_no_usable_vectors(spark):
    for rows in ([], [(1, None)]):
        assert centroids.with_inertia(*centroids.cluster_vectors(table(spark, rows))).count() == 0
