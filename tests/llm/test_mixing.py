from collections import defaultdict

from tallyspark.llm import mixing


def table(spark, rows):
    """(id, text, source) rows with columns whose names could clash."""
    rows = [(i, text, source, 7, 1.5, "x") for i, text, source in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, rank double, of string")


def plain_targets(sizes, weights, most_copies):
    """Share out by weight; give those above their limit just that, and share again."""
    names = sorted((n for n in sizes if n is not None), key=lambda n: n.encode()) + [None] * (None in sizes)
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    full = set()
    while True:
        left = sum(sizes.values()) - sum(most_copies * sizes[n] for n in full)
        open_weight = sum(weight[n] for n in names if n not in full)
        targets = {n: most_copies * sizes[n] if n in full else left * weight[n] / open_weight for n in names}
        above = {n for n in names if n not in full and targets[n] > most_copies * sizes[n]}
        if not above:
            return targets
        full |= above


def many_rows():
    rows, i = [], 0
    for source, texts in (("b", 400), ("a", 30), (None, 150), ("ü", 90), ("z", 2), ("B", 200)):
        for k in range(texts):
            rows.append((i, "word " * (5 + 37 * k % 211), source))
            i += 1
    return rows + [(5000, "long " * 9000, "b"), (5001, None, "b"), (5002, " \n", "empty"), (None, "one two", "b"), (None, "one two", "b")]


def test_sources_reach_their_targets(spark):
    found = mixing.mix_sources(table(spark, many_rows())).collect()
    assert len(found) == len(many_rows())
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in found:
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 3
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
    expected = plain_targets(sizes, (5, 2, 1), 3)
    assert all(r.source_size == sizes[r.source] for r in found)
    assert expected["a"] == 3 * sizes["a"]  # one source is at its limit
    for source in sizes:
        assert abs(targets[source] - expected[source]) < 1e-6
        assert abs(taken[source] - targets[source]) <= 110, source


def test_reruns_agree_and_longer_texts_are_taken_more_often(spark):
    rows = [(i, "word " * (10 if i % 2 else 300), "ab"[i % 20 < 2]) for i in range(3000)]
    results = []
    for parts in (1, 7):
        found = mixing.mix_sources(table(spark, rows).repartition(parts), weights=(1, 1)).collect()
        results.append(sorted((r.id, r.copies) for r in found))
    assert results[0] == results[1]
    copies = dict(results[0])
    mean = lambda ids: sum(copies[i] for i in ids) / len(ids)
    source = [i for i in range(3000) if i % 20 >= 2]
    assert mean([i for i in source if i % 2]) < 0.5 * mean([i for i in source if not i % 2])


def test_tables_without_words(spark):
    assert mixing.mix_sources(table(spark, [])).count() == 0
    found = mixing.mix_sources(table(spark, [(1, None, None), (2, "", "a")])).collect()
    assert [(r.size, r.source_size, r.target, r.taken) for r in found] == [(0, 0, 0.0, 0)] * 2
