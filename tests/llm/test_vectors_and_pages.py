import hashlib
import io
import random
import zipfile

import numpy as np

from tallyspark.llm import neighbours, warc


def brute_force(vectors, queries, most):
    found = {}
    for q in queries:
        scores = []
        for i, v in vectors.items():
            if i != q:
                scores.append((-sum(a * b for a, b in zip(vectors[q], v)), i))
        found[q] = [i for _, i in sorted(scores)[:most]]
    return found


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, bucket string")


def test_neighbours_reach_the_recall_and_break_ties_by_id(spark):
    chance = np.random.default_rng(1)
    drawn = chance.normal(size=(1500, 16)).astype(np.float32)
    rows = dict(enumerate((drawn / np.linalg.norm(drawn, axis=1, keepdims=True)).tolist()))
    rows |= {i: rows[0] for i in range(3000, 3400)}  # a third of what a query near them meets is equal
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] * 16), (9080, [1.0])]
    found = neighbours.nearest_neighbours(table(spark, [(i, v, "x") for i, v in [*rows.items(), *odd]]), "id % 20 = 0", chunk_rows=300).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query, r.rank)):
        got.setdefault(r.query, []).append(r.id)
    expected = brute_force(rows, [i for i in rows if i % 20 == 0], 20)
    assert got.keys() == expected.keys() and all(len(x) == 20 for x in got.values())
    assert sum(len(set(got[q]) & set(expected[q])) for q in got) >= 0.9 * sum(map(len, expected.values()))
    assert got[0] == list(range(3000, 3020))


def test_queries_of_a_bucket_meet_its_vectors_in_bounded_groups(spark):
    side = lambda n: spark.range(n).selectExpr("id", "array(1D) as vector", "0L as bucket")
    filed, asked = neighbours._dealt(side(500), side(2000), 300)
    groups = ["bucket", "chunk", "block"]
    for part in (filed, asked):
        assert max(r["count"] for r in part.groupBy(groups).count().collect()) < 400
    meetings = filed.withColumnRenamed("id", "of").join(asked, groups).select("of", "id")
    assert meetings.count() == meetings.distinct().count() == 500 * 2000


def test_few_vectors_are_all_found(spark):
    rows = [(0, [1.0, 0.0], ""), (1, [-1.0, 0.0], ""), (2, [0.0, 1.0], ""), (2, [0.0, 1.0], "")]
    found = neighbours.nearest_neighbours(table(spark, rows), "id % 20 = 0").orderBy("rank").collect()
    assert [(r.id, r.score) for r in found] == [(2, 0.0), (1, -1.0)]
    assert neighbours.nearest_neighbours(table(spark, []), "id % 20 = 0").count() == 0


def test_pages_survive_the_round_trip(spark):
    long = "<p>" + "é\r\n\r\n" * 90 + "</p>"
    pages = [(5, "http://a.example/", long), (3, None, long), (9, "x\r\ny", long), (1, "u", "short"), (2, "u", "short"), (4, "u", None), (6, "u", "")]
    found = {r.id: r for r in warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        i: ("revisit", 3) if i in (5, 9) else ("response", None) for i, _, _ in pages
    }
    for i, _, html in pages:
        assert found[i].digest == hashlib.sha256((html or "").encode()).hexdigest()
        assert bytes(found[i].payload).decode() == ("" if i in (5, 9) else html or "")
    assert warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_pages_without_an_id_and_repeated_rows_keep_their_records(spark):
    long = "<p>" + "x" * 200
    pages = [(None, "u", long), (None, "u", "short"), (7, "u", long), (7, "u", long), (8, None, long)]
    read = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))
    found = sorted(((r.id, r.record_type, r.refers_to) for r in read.collect()), key=str)
    assert found == sorted([(None, "response", None)] * 2 + [(7, "response", None)] * 2 + [(8, "revisit", 7)], key=str)
    assert read.rdd.getNumPartitions() > 1


def test_directories_with_64_bit_entries_and_compressed_members(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 2)
    data = {f"member{i}": random.Random(i).randbytes(300) for i in range(5)}
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        for name, content in data.items():
            package.writestr(name, content)
        package.writestr("packed", b"x" * 500, zipfile.ZIP_DEFLATED)
        package.comment = b"a comment"
    found = warc.members(file, len(file.getvalue()))
    assert {m.name: file.getvalue()[m.start : m.start + m.size] for m in found} == data
