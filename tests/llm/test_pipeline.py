import random

import corpus_pipeline


def test_pipeline_packs_good_texts_once_and_drops_the_rest(spark, scratch):
    chance = random.Random(3)
    text = lambda: " ".join("".join(chance.choices(["the", "ing", "or"], k=3)) for _ in range(80))
    good = {i: text() for i in range(40)}
    rows = [(i, t, "en", None, None) for i, t in good.items()]
    rows += [(100, good[0], None, "x", 1), (101, None, "en", "x", 1), (102, "", "en", "x", 1), (103, "12 34", "en", "x", 1), (104, "too short", "en", "x", 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in good], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    packed = [p.doc_id for r in corpus_pipeline.run(spark, scratch).collect() for p in r.pieces]
    assert sorted(packed) == sorted(good)
    empty = spark.createDataFrame([], schema)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, scratch).count() == 0


def test_one_copy_stays_though_ids_are_repeated_missing_or_reused(documents, spark, scratch):
    chance = random.Random(4)
    a, b, c, d = (" ".join(str(chance.random()) for _ in range(60)) for _ in range(4))
    # id 7 stands for a copy of a and for c, which has no copy
    rows = [(5, a), (5, a), (7, a), (7, c), (None, b), (None, b), (None, d), (9, d)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents(rows), scratch).collect()
    assert sorted((r.text, r.doc_id or 0) for r in kept) == sorted([(a, 5), (b, 0), (c, 7), (d, 9)])
