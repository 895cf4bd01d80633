import itertools
import random

import numpy as np
import xxhash

from tallyspark.llm import simhash


def plain_fingerprint(text, size=3):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def plain_components(prints):
    """{id: smallest id reached} by comparing every pair."""
    root = {i: i for i, _ in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for (i, a), (j, b) in itertools.combinations(prints, 2):
        if (a ^ b).bit_count() <= 3:
            x, y = sorted((find(i), find(j)))
            root[y] = x
    return {i: find(i) for i, _ in prints}


ODD_TEXTS = [None, "", " \n\t ", "one", "One", "one two", "É é É é", "a b c d e f", "a\x1cb c d e", "x " * 5000, "\U0001f600 \U0001f600 b"]


def test_fingerprints_of_odd_texts():
    for text in ODD_TEXTS:
        assert simhash.fingerprint(text) == plain_fingerprint(text), text


def test_spark_hashes_a_shingle_alike(spark):
    row = spark.sql("select xxhash64('the quick fox') as h").first()
    assert row.h % (1 << 64) == plain_fingerprint("The quick\nfox")


def test_components_equal_brute_force(documents):
    chance = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    rows, number = [], 0
    for _ in range(60):
        text = chance.choices(words, k=chance.choice([4, 40, 200, 600]))
        for _ in range(chance.choice([1, 1, 2, 9])):
            number += 1
            rows.append((number * 7, " ".join(text)))
            text = list(text)
            text[chance.randrange(len(text))] = chance.choice(words)
    rows += [(100_000 + i, text) for i, text in enumerate(ODD_TEXTS)] + [(99_999, None)]
    found = simhash.near_duplicates(documents(rows)).collect()
    expected = plain_components([(i, plain_fingerprint(text)) for i, text in rows])
    assert {r.id: r.component for r in found} == expected
    assert len(set(expected.values())) < len(expected)
    assert simhash.near_duplicates(documents([])).count() == 0


def test_index_finds_all_links_of_a_dense_group():
    chance = np.random.default_rng(3)
    base = chance.integers(0, 1 << 30, 12, dtype=np.uint64)
    near = [int(b) ^ sum(1 << int(i) for i in chance.choice(38, chance.integers(0, 6), replace=False)) for b in base for _ in range(60)]
    codes = np.unique(np.array(near, np.uint64))
    rank = codes.copy()
    for step in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(step)
    codes = codes[np.argsort(rank)]
    parent = simhash.near_groups(codes, np.zeros(len(codes), np.int64), at_once=5000)
    expected = plain_components(list(enumerate(map(int, codes))))
    assert parent.tolist() == [expected[i] for i in range(len(codes))]
