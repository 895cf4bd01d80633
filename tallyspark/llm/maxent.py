"""Log-probabilities of texts under a hashed maximum-entropy language model.

The tokens are a text's lower-case words and one end.  A token's probability is
the softmax over groups of classes, times that over the classes of its group,
times that over the tokens of its class, so that each token touches few weights:

* the most frequent tokens are *heads*, in classes of equal size;
* all others belong to a class by their last two bytes, which tell languages,
  endings and punctuation apart; within it they keep their smoothed share of the
  corpus;
* tokens that no training text holds are one class more, as likely at first as
  a token that was seen once.

Scores of groups, classes and heads are their logarithmic share of the corpus plus the
weights of hashed features of the text before them: the word before, the two
words before, and the word before that one skipped.  Counts and weights both
cover every training text.  The weights are fitted in rounds: each task runs
gradient steps on its share of the texts, then the tasks' weights are averaged.
One round is usual: more of them raised no score of texts held out.

The longer the corpus, the more feature buckets and heads there are.  Their
product, the number of weights, grows as the square root of the corpus.

A count has to come back to every text that uses the word.  Texts are therefore
dealt into blocks, and each block asks once for each of its different words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.batches import WORD_VALUES, Words, hashed_words, mixed, text_slices
from tallyspark.session import stored

SMOOTHING = 0.1
TAIL_CLASSES = 40
HEAD_CLASSES = 12
UNSEEN = TAIL_CLASSES + HEAD_CLASSES
#: Classes of one group; the last group has fewer, and its other places are never chosen.
GROUP_SIZE = 8
GROUPS = UNSEEN // GROUP_SIZE + 1

#: Feature buckets and heads of each class for a corpus of up to so many tokens; a longer one has more.
LEAST_FEATURES = 1 << 14
LEAST_HEADS_PER_CLASS = 16
LEAST_TOKENS = 1 << 24

#: Each round has at least so many tasks if the texts have as many partitions, and more
#: only if each reads so many times the bytes of the weights that it returns.
LEAST_TASKS = 6
TEXT_PER_WEIGHTS = 16

#: Weights are averaged in runs of so many feature buckets.
BUCKETS_AT_ONCE = 256

#: The text's end as a token; no word has this hash but by chance.
END = np.uint64(0x5851F42D4C957F2D)


@dataclass(frozen=True)
class Model:
    """What scoring needs besides the counts of the words at hand."""

    tokens: int
    distinct: int
    #: The heads' hashes as signed numbers in ascending order, and the place of each in class order.
    head_hashes: np.ndarray
    head_places: np.ndarray
    #: For each of the three choices (a group, its class, that class's head), the corpus share of
    #: every option as a natural logarithm: (places to choose at, options).
    priors: tuple[np.ndarray, np.ndarray, np.ndarray]
    #: The same with a weight for each feature bucket: (buckets, places to choose at, options).
    weights: tuple[np.ndarray, np.ndarray, np.ndarray]

    @property
    def buckets(self) -> int:
        return len(self.weights[0])

    @property
    def heads_per_class(self) -> int:
        return self.priors[2].shape[1]

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Each token's place among the heads, or -1."""
        if not len(self.head_hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.head_hashes, hashes), len(self.head_hashes) - 1)
        return np.where(self.head_hashes[at] == hashes, self.head_places[at], -1)


def model_size(tokens: int) -> tuple[int, int]:
    """How many feature buckets, and heads of each class, a corpus of so many tokens gets."""
    growth = max(1.0, tokens / LEAST_TOKENS)
    return round(LEAST_FEATURES * growth ** (1 / 3)), round(LEAST_HEADS_PER_CLASS * growth ** (1 / 6))


def tail_class(data: np.ndarray, words: Words) -> np.ndarray:
    """The class that a word has unless it is a head."""
    last = WORD_VALUES[data[words.end - 1]]
    before = np.where(words.end - words.start > 1, WORD_VALUES[data[np.maximum(words.end - 2, 0)]], np.uint64(0))
    return (mixed(last * np.uint64(257) + before) % np.uint64(TAIL_CLASSES)).astype(np.int64)


def tokens_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, hash, tail class) of every token in order, each text's end after its words."""
    words = hashed_words(data, offsets)
    texts = np.arange(len(offsets) - 1)
    at = np.searchsorted(words.row, texts, "right")
    return (
        np.insert(words.row, at, texts),
        np.insert(words.hash, at, END).view(np.int64),
        np.insert(tail_class(data, words), at, 0),
    )


def _features(text: np.ndarray, hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Three of the feature buckets for every token, from the two tokens before it in its text."""
    own = hashes.view(np.uint64)
    start = np.uint64(1)
    one, two = np.full(len(own), start), np.full(len(own), start)
    one[1:] = np.where(text[1:] == text[:-1], own[:-1], start)
    two[2:] = np.where(text[2:] == text[:-2], own[:-2], start)
    hashed = (one, one * np.uint64(3) + two * np.uint64(5), two ^ np.uint64(0xABCDEF))
    return np.stack([((mixed(x) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64) for x in hashed])


def _choices(model: Model, place: np.ndarray, classes: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray, np.ndarray], ...]:
    """For each of the three choices: which tokens make it, where, and the option that they take."""
    every, heads = np.arange(len(classes)), np.flatnonzero(place >= 0)
    group, within = np.divmod(classes, GROUP_SIZE)
    return (every, np.zeros_like(group), group), (every, group, within), (heads, *np.divmod(place[heads], model.heads_per_class))


def _scores(prior: np.ndarray, weights: np.ndarray, rows: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Each token's scores of its options: their prior, plus the weights in the rows of its three features."""
    scores = prior.take(at, 0)
    for row in rows:
        scores += weights.take(row, 0)
    return scores


def _totals(scores: np.ndarray) -> np.ndarray:
    """The row sums, by a product, which numpy does faster for short rows."""
    return scores @ np.ones(scores.shape[1], scores.dtype)


def _step(model: Model, buckets: np.ndarray, place: np.ndarray, classes: np.ndarray, state: list[tuple[np.ndarray, np.ndarray]], rate: float) -> None:
    """One gradient step on a batch of tokens; each weight moves less the larger its gradients have been.

    ``state`` has for each choice the squared gradients so far, and zeros to add up new ones in.
    """
    for prior, weights, (sizes, total), (tokens, at, option) in zip(model.priors, model.weights, state, _choices(model, place, classes)):
        places, options = prior.shape
        weights = weights.reshape(-1, options)
        rows = buckets[:, tokens] * places + at
        error = np.exp(_scores(prior, weights, rows, at))
        error /= -_totals(error)[:, None]
        error[np.arange(len(tokens)), option] += 1
        for row in rows:
            np.add.at(total.reshape(-1), (row[:, None] * options + np.arange(options)).ravel(), error.ravel())
        used = np.zeros(len(weights), bool)
        used[rows] = True
        seen = np.flatnonzero(used)
        gradient = total.take(seen, 0)
        total[seen] = 0
        size = sizes.take(seen, 0) + gradient**2
        sizes[seen] = size
        weights[seen] += np.float32(rate) * gradient / np.sqrt(size + 1)


def _train_task(model: Model, batches: Iterator[pa.RecordBatch], rate: float, batch_tokens: int = 1 << 16) -> tuple[np.ndarray, int]:
    """Gradient steps over a task's texts, starting from the shared weights: each bucket's new weights, and the tokens seen."""
    # cast, not only copied: np.add.at takes twenty times as long for the number types of arrays that were sent to the task
    model = replace(model, **{name: tuple(x.astype(np.float32) for x in getattr(model, name)) for name in ("priors", "weights")})
    state = [tuple(np.zeros((x.shape[0] * x.shape[1], x.shape[2]), np.float32) for _ in range(2)) for x in model.weights]
    seen = 0
    for batch in batches:
        for part in text_slices(batch.column(0), batch_tokens * 6):
            text, hashes, classes = tokens_of(part.data, part.offsets)
            for start in range(0, len(text), batch_tokens):
                cut = slice(start, start + batch_tokens)
                place = model.places(hashes[cut])
                target = np.where(place >= 0, TAIL_CLASSES + place // model.heads_per_class, classes[cut])
                _step(model, _features(text[cut], hashes[cut], model.buckets), place, target, state, rate)
            seen += len(text)
    return np.concatenate([x.reshape(model.buckets, -1) for x in model.weights], axis=1), seen


def _average(tasks: pa.Table) -> pa.Table:
    """The tasks' mean weights for one run of feature buckets, each task counting by its tokens."""
    seen = tasks.column("seen").to_pylist()
    # the sums of half-precision weights are all but exact, in whatever order the tasks arrive
    total = sum(n * np.frombuffer(x.as_py(), np.float16).astype(np.float64) for n, x in zip(seen, tasks.column("weights")))
    mean = pa.array([(total / sum(seen)).astype(np.float16).tobytes()], pa.binary())
    return pa.table([tasks.column("first").slice(0, 1), mean], ["first", "weights"])


def _fit(model: Model, texts: DataFrame, rounds: int) -> Model:
    """Rounds of gradient steps over all texts in parallel tasks; each round ends with the average of the tasks' weights."""
    spark = texts.sparkSession
    for turn in range(rounds):
        shared = spark.sparkContext.broadcast(model)

        def train(batches: Iterator[pa.RecordBatch], shared=shared, rate=0.5 / (turn + 1)) -> Iterator[pa.RecordBatch]:
            weights, seen = _train_task(shared.value, batches, rate)
            for first in range(0, len(weights) if seen else 0, BUCKETS_AT_ONCE):
                run = pa.array([weights[first : first + BUCKETS_AT_ONCE].astype(np.float16).tobytes()], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([first]), pa.array([seen]), run], ["first", "seen", "weights"])

        trained = texts.mapInArrow(train, "first long, seen long, weights binary")
        runs = trained.groupBy("first").applyInArrow(_average, "first long, weights binary").collect()
        if runs:
            weights = np.frombuffer(b"".join(r.weights for r in sorted(runs, key=lambda r: r.first)), np.float16).reshape(model.buckets, -1)
            ends = np.cumsum([x[0].size for x in model.weights])[:-1]
            model = replace(model, weights=tuple(x.astype(np.float32).reshape(y.shape) for x, y in zip(np.split(weights, ends, axis=1), model.weights)))
    return model


def _word_uses(held_out: np.ndarray, text: np.ndarray, hashes: np.ndarray, classes: np.ndarray) -> pa.RecordBatch:
    """Each different token once: how often texts to learn from use it, and its tail class."""
    words, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    uses = np.bincount(which, weights=~held_out[text], minlength=len(words)).astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(words), pa.array(uses), pa.array(classes[first].astype(np.int32))], ["word", "uses", "class"])


def _block_tokens(held_out: pa.Array, texts: pa.Array) -> tuple[np.ndarray, ...]:
    """All tokens of a block of texts, cut in slices to keep the working arrays small."""
    parts = []
    for part in text_slices(texts):
        text, hashes, classes = tokens_of(part.data, part.offsets)
        parts.append(((text + part.start).astype(np.int32), hashes, classes.astype(np.int8)))
    return held_out.to_numpy(zero_copy_only=False).astype(bool), *map(np.concatenate, zip(*parts))


def _count_model(counts: DataFrame) -> Model:
    """Corpus size, heads and shares from the count of every word; only the heads and figures of bounded size reach the driver."""
    tails = {r["class"]: r for r in counts.groupBy("class").agg(F.sum("uses").alias("uses"), F.count("*").alias("words"), F.sum((F.col("uses") == 1).cast("long")).alias("once")).collect()}
    tokens, distinct = (sum(r[name] for r in tails.values()) for name in ("uses", "words"))
    features, heads_per_class = model_size(tokens)
    heads = counts.orderBy(F.desc("uses"), "word").limit(HEAD_CLASSES * heads_per_class).collect()
    hashes = np.array([r.word for r in heads], np.int64)
    mass = np.full(GROUPS * GROUP_SIZE, SMOOTHING)
    for number, row in tails.items():
        mass[number] += row.uses + SMOOTHING * row.words
    head_mass = np.full(HEAD_CLASSES * heads_per_class, 1e-9)
    for place, row in enumerate(heads):
        head_mass[place] = row.uses + SMOOTHING
        mass[row["class"]] -= row.uses + SMOOTHING
    grouped = head_mass.reshape(HEAD_CLASSES, heads_per_class)
    mass[TAIL_CLASSES:UNSEEN] = grouped.sum(axis=1)
    mass[UNSEEN] = SMOOTHING + sum(r.once for r in tails.values())
    mass[UNSEEN + 1 :] = 0
    by_group = np.maximum(mass, 1e-9).reshape(GROUPS, GROUP_SIZE)
    order = np.argsort(hashes)
    priors = tuple(np.log(x / x.sum(axis=1, keepdims=True)).astype(np.float32) for x in (by_group.sum(axis=1)[None], by_group, grouped))
    weights = tuple(np.zeros((features, *x.shape), np.float32) for x in priors)
    return Model(tokens, distinct, hashes[order], np.arange(len(hashes))[order], priors, weights)


def _score_block(model: Model, tails: np.ndarray, documents: pa.Table, counts: pa.Table) -> pa.Table:
    """Both log-probabilities of every text in a block, given the corpus counts of the block's words."""
    held_out, text, hashes, classes = _block_tokens(documents.column("held_out"), documents.column("text"))
    known = counts.column("word").to_numpy()
    order = np.argsort(known)
    uses = counts.column("total").to_numpy()[order][np.searchsorted(known[order], hashes)]
    base = np.log10((uses + SMOOTHING) / (model.tokens + SMOOTHING * (model.distinct + 1)))
    score = np.empty(len(text))
    for start in range(0, len(text), 1 << 15):
        before = max(0, start - 2)
        cut = slice(start, start + (1 << 15))
        place = np.where(uses[cut] > 0, model.places(hashes[cut]), -1)
        buckets = _features(text[before : cut.stop], hashes[before : cut.stop], model.buckets)[:, start - before :]
        target = np.where(uses[cut] == 0, UNSEEN, np.where(place >= 0, TAIL_CLASSES + place // model.heads_per_class, classes[cut]))
        # a tail word's share of its class is known; all other factors are the model's
        natural = np.where((uses[cut] == 0) | (place >= 0), 0.0, np.log(uses[cut] + SMOOTHING) - tails[classes[cut]])
        for prior, weights, (tokens, at, option) in zip(model.priors, model.weights, _choices(model, place, target)):
            places, options = prior.shape
            scores = _scores(prior, weights.reshape(-1, options), buckets[:, tokens] * places + at, at)
            natural[tokens] += scores[np.arange(len(tokens)), option] - np.log(_totals(np.exp(scores)))
        score[cut] = natural / np.log(10)
    n = documents.num_rows
    return pa.table(
        {
            "id": documents.column("id"),
            "held_out": documents.column("held_out"),
            "n_tokens": np.bincount(text, minlength=n),
            "n_known": np.bincount(text, uses > 0, n).astype(np.int64),
            "train_tokens": np.full(n, model.tokens),
            "base_score": np.bincount(text, base, n),
            "score": np.bincount(text, score, n),
        }
    )


def score_texts(
    documents: DataFrame,
    held_out: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    rounds: int = 1,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every text.

    ``held_out`` is an SQL condition for the rows that nothing is learned from.
    ``base_score`` is the text's log10 probability if every token had its
    smoothed share of the corpus, ``score`` the model's.  Null and empty texts
    hold only their end.  Repeated rows count and return as often as they come.
    """
    chosen = documents.select(
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
    )
    size = chosen.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    blocks = 1 + size // block_bytes

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, size = [], 0
        for batch in batches:
            for part in text_slices(batch.column(1)):
                kept.append((batch.column(0).slice(part.start, part.stop - part.start), batch.column(1).slice(part.start, part.stop - part.start)))
                size += len(part.data)
                if size >= block_bytes:
                    yield _word_uses(*_block_tokens(*map(pa.concat_arrays, zip(*kept))))
                    kept, size = [], 0
        if kept:
            yield _word_uses(*_block_tokens(*map(pa.concat_arrays, zip(*kept))))

    counts = (
        chosen.select("held_out", "text")
        .filter("not held_out")
        .mapInArrow(count_words, "word long, uses long, class int")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"), F.min("class").alias("class"))
    )
    counts = stored(counts, "word-counts")
    model = _count_model(counts)
    tasks = max(LEAST_TASKS, size // (TEXT_PER_WEIGHTS * sum(x.nbytes for x in model.weights)))
    model = _fit(model, chosen.filter("not held_out").select("text").coalesce(tasks), rounds)
    # words of a tail class share what its heads leave over
    mass = dict(counts.groupBy("class").agg(F.sum(F.col("uses") + SMOOTHING)).collect())
    tails = np.array([mass.get(k, 1.0) for k in range(TAIL_CLASSES)])
    for row in counts.orderBy(F.desc("uses"), "word").limit(len(model.head_hashes)).collect():
        tails[row["class"]] -= row.uses + SMOOTHING
    shared = documents.sparkSession.sparkContext.broadcast((model, np.log(np.maximum(tails, 1e-9))))

    def ask(documents: pa.Table) -> pa.Table:
        held, text, hashes, classes = _block_tokens(documents.column("held_out"), documents.column("text"))
        words = np.unique(hashes)
        return pa.table({"block": np.full(len(words), documents.column("block")[0].as_py()), "word": words})

    def score(documents: pa.Table, counts: pa.Table) -> pa.Table:
        return _score_block(*shared.value, documents, counts)

    dealt = chosen.withColumn("block", F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(blocks))).repartition("block")
    asked = dealt.groupBy("block").applyInArrow(ask, "block long, word long")
    answers = asked.join(counts.select("word", F.col("uses").alias("total")), "word", "left").select("block", "word", F.coalesce("total", F.lit(0)).alias("total"))
    schema = "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)
