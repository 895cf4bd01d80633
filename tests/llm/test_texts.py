"""Operators on texts against plain versions, round trips and held-out accuracy. All texts are made up for the tests."""

import base64
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

from pyspark.sql import functions as F

from tallyspark.llm import bpe, language, maxent, packing, pii, quality, toxicity
from tallyspark.llm.batches import sample_by_id

ODD_TEXTS = [None, "", " \n\t ", "a", "one two", "\x1c \x85 é", "x " * 20_000, "z" * 3000, "\U0001f600 12", "a b c a b c\n\na b c a b c\n", "日本語"]


def rows_of(texts):
    return list(enumerate(texts))


# tokens


@pytest.fixture(scope="module")
def library_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_tokens_equal_the_librarys_and_decode_to_the_text(documents, library_tokenizer):
    chance = random.Random(1)
    texts = ODD_TEXTS + ["".join(chance.choices("abcdeèß '\n  019.%日🙂", k=chance.randrange(90))) for _ in range(300)]
    found = {r.id: r for r in bpe.decode(bpe.encode(documents(rows_of(texts)))).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert np.frombuffer(found[i].ids, "<u4").tolist() == library_tokenizer.encode_ordinary(text or "")
        assert bytes(found[i].decoded).decode() == (text or "")


# packing


def test_every_token_is_packed_once_and_fits(documents, spark):
    sizes = [0, 1, 511, 512, 513, 4096, 4097, 20_000, None, *random.Random(2).choices(range(1, 3000), k=400)]
    counted = spark.createDataFrame([(i, n) for i, n in enumerate(sizes)], "id long, tokens long")
    packed = packing.pack_texts(counted, tokens_per_group=100_000).collect()
    places = Counter()
    for row in packed:
        assert sum(p.tokens for p in row.pieces) == row.tokens <= row.length in packing.SEQUENCE_COSTS
        assert row.length == min(x for x in packing.SEQUENCE_COSTS if x >= row.tokens)
        for p in row.pieces:
            places[p.doc_id] += p.tokens
            assert p.start % max(packing.SEQUENCE_COSTS) == 0
    assert dict(places) == {i: n or 0 for i, n in enumerate(sizes)}
    assert packing.pack_texts(counted.limit(0)).count() == 0


def test_best_fit_takes_the_tightest_room():
    rooms = packing._Rooms(100)
    for room, number in ((40, 1), (7, 2), (90, 3), (40, 4)):
        rooms.add(room, number)
    assert [rooms.take(n) for n in (8, 7, 41, 40, 1)] == [(40, 4), (7, 2), (90, 3), (40, 1), None]


# quality


def plain_measures(text):
    text = text or ""
    words = [w for w in re.split("[ \t-\r]+", text) if w]
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search("[^ \t-\r]", x)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_a_plain_count(documents):
    chance = random.Random(4)
    texts = ODD_TEXTS + ["".join(chance.choices(["a", "b", "c", " ", " ", "\n", "#"], k=chance.randrange(400))) for _ in range(200)]
    for r in quality.measured(documents(rows_of(texts))).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_measures(texts[r.id])


def test_binomial_sum_is_exact(spark):
    cases = [(k, n) for n in (1, 30, 400, 20_000) for k in (0, 1, 5, 30) if k <= n]
    frame = spark.createDataFrame(cases, "rejected long, good long").withColumn("p", quality._likely_by_chance("rejected", "good", 0.01))
    for r in frame.collect():
        terms = [math.lgamma(r.good + 1) - math.lgamma(i + 1) - math.lgamma(r.good - i + 1) + i * math.log(0.01) + (r.good - i) * math.log(0.99) for i in range(r.rejected + 1)]
        assert r.p == pytest.approx(sum(map(math.exp, terms)), rel=1e-6, abs=1e-12)


def test_rules_need_enough_labels_and_spare_good_texts(documents, spark):
    words = [f"w{i}" for i in range(500)]
    chance = random.Random(6)
    rows = [(i, " ".join(w + ("#" if i % 10 == 0 else "") for w in chance.sample(words, 60))) for i in range(3000)]
    labels = spark.createDataFrame([(i, i % 10 > 0) for i, _ in rows], "id long, good boolean")
    judged = quality.judge(documents(rows), labels, with_rows=True)
    assert "Exchange hashpartitioning" not in judged._jdf.queryExecution().executedPlan().toString()
    assert {r.id for r in judged.filter("not kept").collect()} == {i for i, _ in rows if i % 10 == 0}
    assert quality.judge(documents(rows), labels.limit(50)).filter("not kept").count() == 0
    assert quality.judge(documents([]), labels).count() == 0


def test_every_language_has_cutoffs_and_rare_ones_share_theirs(spark):
    strata = {"en": 3000, "es": 400, "it": 150, "pt": 150}
    rows, i = [], 0
    for stratum, texts in strata.items():
        for k in range(texts):
            # a tenth has symbols; one good text in two hundred repeats many lines
            rows.append((i, stratum, 100, 500, 60 if k % 10 == 0 else 0, 10, 20, 15 if k % 200 == 1 else 0, 0))
            i += 1
    counts = spark.createDataFrame(rows, "id long, stratum string, n_words long, word_chars long, n_symbols long, n_capitals long, n_lines long, n_dup_lines long, n_repeat_words long")
    labels = counts.select("id", (F.col("n_symbols") == 0).alias("good"))
    cutoffs = quality.choose_cutoffs(counts, labels).collect()
    assert {r.stratum for r in cutoffs} == set(strata) and all(r.symbols == 0.02 for r in cutoffs)
    kept = quality.judged(counts, quality.choose_cutoffs(counts, labels)).join(labels, "id")
    assert kept.filter("kept and not good").count() == 0
    rejected = {r.stratum: r.share for r in kept.filter("good").groupBy("stratum").agg(F.avg(F.when(F.col("kept"), 0).otherwise(1)).alias("share")).collect()}
    assert max(rejected.values()) <= 0.02
    strict = quality.choose_cutoffs(counts, labels, most_rejected=0.001).collect()
    assert len(strict) == 4 and all(r[rule] is None for r in strict for rule in quality.RULES)


# languages


def test_languages_are_told_apart_on_unseen_texts(documents):
    chance = random.Random(8)
    endings = {"en": ["ing", "the", "tion"], "fr": ["eau", "é", "que"], "de": ["ung", "ß", "sch"]}
    text = lambda lang: " ".join("".join(chance.choices(endings[lang], k=chance.randint(1, 3))) for _ in range(40))
    rows = [(i, text(lang), lang, None) for i, lang in enumerate(list(endings) * 60)]
    spark = documents([]).sparkSession
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, language_score string")
    model = language.train(table.filter("doc_id % 3 = 0").union(table.filter("doc_id % 5 = 1")))
    odd = spark.createDataFrame([(1000 + i, t, None, None) for i, t in enumerate([None, "", "12 + 3", "\x1c"])], table.schema)
    found, names = language.identify(table.union(odd), model)
    assert names["score"] != "language_score"
    for r in found.collect():
        assert r[names["language"]] == ("und" if r.doc_id >= 1000 else r.lang)
        assert r[names["rejected"]] == (r.doc_id >= 1000) and 0 <= r[names["score"]] <= 1


# toxicity


def test_chain_finds_marked_texts_and_spares_others(documents, spark):
    chance = random.Random(9)
    plain, bad = [f"word{c}{d}" for c in "abcdefgh" for d in "abcdefgh"], ["fool", "oaf"]
    rows = [(i, " ".join(chance.sample(plain, 30) + chance.sample(bad, 1) * (i % 4 == 0))) for i in range(800)]
    labels = spark.createDataFrame([(i, int(i % 8 == 0), int(i % 4 == 0)) for i in range(400)], "id long, strong int, toxic int")
    chain = toxicity.train(documents(rows), labels, ["strong", "toxic"])
    found = {r.id: r for r in toxicity.score(documents(rows + [(900, None), (901, "")]), chain).collect()}
    assert len(found) == 802
    assert all((found[i].toxic > chain.limits[1]) == (i % 4 == 0) for i in range(400, 800))
    assert found[900].toxic < chain.limits[1]


def test_a_rare_languages_toxic_words_are_learned(spark):
    chance = random.Random(10)
    plain, bad = {"en": [f"en{i}" for i in range(300)], "es": [f"es{i}" for i in range(300)]}, {"en": ["fool", "oaf"], "es": ["tonto", "bobo"]}
    rows = []
    for i in range(3000):
        lang = "es" if i % 20 == 7 else "en"
        marked = i // 20 % 4 == 0
        rows.append((i, " ".join(chance.sample(plain[lang], 20) + chance.sample(bad[lang], 1) * marked), lang, int(marked)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    chain = toxicity.train(table, table.filter("doc_id < 2000").select(F.col("doc_id").alias("id"), "toxic"), ["toxic"], texts=600)
    found = toxicity.score(table.filter("doc_id >= 2000").drop("toxic"), chain).collect()
    assert all((r.toxic > chain.limits[0]) == (r.id // 20 % 4 == 0) for r in found)


# personal data


def plain_pattern_spans(text):
    """The patterns as they are written down, searched from left to right."""
    found = []
    for kind, pattern in (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
        ("card", r"[0-9]([ -]?[0-9])+"),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]"),
    ):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(x) > 255 for x in m[0].split(".")):
                continue
            if kind == "card" and not (13 <= len(digits) <= 19 and sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(digits[::-1])) % 10 == 0):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            found.append(pii.Span(kind, m.start(), m.end()))
    return found


def test_pattern_spans_equal_plain_searches():
    chance = random.Random(12)
    parts = ["4111 1111 1111 1111", "10.0.0.255", "1.2.3.4.5.6.7.8", "+1 (310) 555-4510", "a.b@c-d.example", "@", "@x.y", "a@b@c.d", ".", " ", "-", "é", "0", "37", "+", "(", "a", "%", "\n", "0000256.1.1.1"]
    for _ in range(4000):
        text = "".join(chance.choices(parts, k=chance.randint(1, 9)))
        assert pii.pattern_spans(text) == plain_pattern_spans(text), text


def test_field_adds_spans_and_redaction_hides_them(documents):
    chance = random.Random(13)
    number = lambda: f"({chance.randint(200, 999)}) 555-{chance.randint(1000, 9999)}"
    key = lambda: "".join(chance.choices("0123456789abcdef", k=32))
    rows = [(i, f"call me at +1 {number()} or pay {i} dollars for version 2.{i} with key={key()} now") for i in range(200)]
    weights = pii.train(documents(rows))
    asked = [(1, f"call me at {number()} now"), (2, "pay 37 dollars for version 2.4"), (3, None), (4, ""), (5, "mail x@y.example")]
    found = {r.id: [s.kind for s in r.spans] for r in pii.find_personal_data(documents(asked), weights).collect()}
    assert found == {1: ["phone"], 2: [], 3: [], 4: [], 5: ["email"]}
    clean = {r.doc_id: r.text for r in pii.without_personal_data(documents(asked), weights).collect()}
    assert clean == {1: "call me at [PHONE] now", 2: asked[1][1], 3: None, 4: "", 5: "mail [EMAIL]"}


# language model


def test_scores_count_every_training_text_and_beat_plain_shares(documents):
    chance = random.Random(14)
    texts = [" ".join(chance.choice([["the", "red", "fox"], ["A", "blue", "sky"]])[k % 3] for k in range(30)) for _ in range(150)]
    texts += [*ODD_TEXTS, "never seen words", "the the"]
    found = {r.id: r for r in maxent.score_texts(documents(rows_of(texts)), "doc_id % 10 = 0").collect()}
    lower = lambda text: [*(text or "").encode().lower().split(), None]
    counts = Counter(w for i, text in enumerate(texts) if i % 10 for w in lower(text))
    total, distinct = sum(counts.values()), len(counts)
    for i, text in enumerate(texts):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in lower(text))
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(lower(text)), sum(counts[w] > 0 for w in lower(text)), total)
        assert found[i].base_score == pytest.approx(base) and found[i].score < 0
    held_out = [r for i, r in found.items() if r.held_out and i < 150]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_context_is_learned_from_every_text(documents):
    frame = documents([(i, "plain") for i in range(7000)])
    sampled = {r.doc_id for r in sample_by_id(frame, "doc_id", 5000).collect()}
    # word order tells something only in texts that a sample would leave out
    rows = [(i, "plain" if i in sampled else "red fox blue sky " * 5) for i in range(7000)]
    rows += [(7000, "red fox blue sky"), (7001, "red sky blue fox")]
    found = {r.id: r for r in maxent.score_texts(documents(rows), "doc_id >= 7000").filter("held_out").collect()}
    assert found[7000].base_score == pytest.approx(found[7001].base_score)
    assert found[7000].score > found[7001].score + 1


def test_language_model_grows_with_the_corpus():
    sizes = [maxent.model_size(10**k) for k in (3, 8, 10, 12)]
    assert all(a < b and c < d for (a, c), (b, d) in zip(sizes, sizes[1:]))


def test_long_stretches_are_searched_the_same_in_parts(monkeypatch):
    chance = random.Random(12)
    texts = [" ".join(str(chance.randrange(10 ** chance.randint(1, 9))) + chance.choice(["", ".5", "-7", "@x.org"]) for _ in range(400)) for _ in range(5)]
    weights = np.random.default_rng(2).normal(size=(pii.FEATURES, len(pii.LEARNED_KINDS)))
    whole = [pii.find_spans(text, weights)[1] for text in texts]
    monkeypatch.setattr(pii, "PIECES_TOGETHER", 7)
    assert [pii.find_spans(text, weights)[1] for text in texts] == whole and all(whole)
