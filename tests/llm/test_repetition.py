import random
import re

from tallyspark.llm import repetition


def plain_runs(words, least_length=24, least_periods=3):
    """Compare every word with the one a period later, for every period."""
    found = {}
    for period in range(1, len(words) // least_periods + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i + period - start >= max(least_length, least_periods * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((start, end - start, period) for (start, end), period in found.items())


def checked(documents, texts):
    found = {r.id: r for r in repetition.collapse_repetition(documents(list(enumerate(texts)))).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall("[^ \t-\r]+", text or "")
        runs = plain_runs(words)
        assert [tuple(r) for r in found[i].runs] == runs, text
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert found[i].n_words == len(words)
    return found


def test_runs_equal_those_of_a_plain_search(documents):
    chance = random.Random(8)
    texts = []
    for _ in range(250):
        words, alphabet = [], chance.choice([1, 2, 3, 60])
        while len(words) < chance.randint(0, 300):
            phrase = [f"w{chance.randrange(alphabet)}" for _ in range(chance.randint(1, 40))]
            words += phrase * chance.choice([1, 1, 2, 3, 4, 12])
        texts.append(chance.choice([" ", "\n", " \t "]).join(words))
    assert any(r.runs for r in checked(documents, texts).values())


def test_odd_texts(documents):
    texts = [None, "", " \n\t", "a", "a " * 23, "a " * 24, "A a " * 30, "слово é " * 20, "x y " * 30, "a " * 24, "end a b", "a b " * 12]
    found = checked(documents, texts)
    assert [len(found[i].runs) for i in range(6)] == [0, 0, 0, 0, 0, 1]
    assert repetition.collapse_repetition(documents([])).count() == 0


def test_repeated_rows_stay_and_very_long_texts_are_searched_whole(documents):
    phrase = " ".join(f"w{i * i % 7919}" for i in range(50_000))
    rows = [(1, f"start {phrase} {phrase} {phrase} end"), (2, "word " * 400_000), (2, "word " * 400_000), (None, "b " * 30)]
    found = repetition.collapse_repetition(documents(rows)).collect()
    of = lambda i: [([tuple(run) for run in r.runs], r.collapsed) for r in found if r.id == i]
    assert ((1, 150_000, 50_000) in of(1)[0][0]) and of(1)[0][1].endswith(" end")
    assert of(2) == [([(0, 400_000, 1)], "word")] * 2
    assert of(None) == [([(0, 30, 1)], "b")]
