"""Quality rules whose cutoffs are chosen so that few good texts are lost.

Each rule measures a share of a text that junk has more of: symbols, repeated
lines, repeated word sequences or capitals.  Labelled texts
that nothing was fitted on decide how strict the rules may be in each stratum, such
as a language.  The rules are tightened step by step in a fixed order, and the exact
binomial bound on the share of good texts that all of them together would reject
must stay below the limit at every step.  The first step that fails ends the
search; that order is what corrects for testing many steps, so the permitted error is
divided by the number of strata only.  Strata with too few good texts to pass any
step share one search.

Everything is computed with DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.session import stored

SPACES = "[ \\t-\\r]"
SYMBOLS = "[#*$%&|<>]"

#: What each rule measures; a text fails it above the stratum's cutoff.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
}

#: Cutoffs that are tried for every rule, from the loosest on.
CUTOFFS = [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.05, 0.02]

#: The order in which rules are tightened: symbols tell most, so they go first; the others take turns.
STEPS = [("symbols", c) for c in CUTOFFS] + [(rule, c) for c in CUTOFFS for rule in RULES if rule != "symbols"]

#: Bits of a packed number that hold a word's position; the others hold a hash of the words that start there.
POSITION_BITS = 24


def measured(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", stratum_column: str = "lang", with_rows: bool = False
) -> DataFrame:
    """(id, stratum, counts) of every text; null and empty texts have no words, lines or symbols.

    ``with_rows`` adds the whole row that was measured, as the column ``row``.
    """
    rows = [F.struct(*documents.columns).alias("row")] if with_rows else []
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    frame = documents.select(
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(F.col(stratum_column).cast("string"), F.lit("")).alias("stratum"),
        text.alias("text"),
        *rows,
    )
    frame = frame.withColumn("words", F.array_remove(F.split("text", SPACES + "+"), ""))
    frame = frame.withColumn("n_words", F.size("words"))
    # sequences of three words as one number each: its hash above, its first word's position below
    low = (1 << POSITION_BITS) - 1
    frame = frame.withColumn(
        "windows",
        F.expr(
            f"""sort_array(transform(sequence(0, greatest(n_words - 3, 0)), i ->
                shiftleft(xxhash64(get(words, i), get(words, i + 1), get(words, i + 2)), {POSITION_BITS}) | i))"""
        ),
    )
    equal = " and ".join(f"words[int(x & {low}) + {k}] = words[int(windows[%s] & {low}) + {k}]" for k in range(3))
    near = f"(x >> {POSITION_BITS} = windows[%s] >> {POSITION_BITS} and {equal})"
    before, after = (near.replace("%s", at) for at in ("i - 1", "i + 1"))
    frame = frame.withColumn(
        "repeated",
        F.expr(
            f"""sort_array(transform(filter(windows, (x, i) -> n_words > 3 and
                (i > 0 and {before} or i < n_words - 3 and {after})), x -> int(x & {low})))"""
        ),
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    return frame.select(
        "id",
        "stratum",
        F.col("n_words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit("\\p{Lu}")).cast("long").alias("n_capitals"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.expr("aggregate(repeated, named_struct('n', 0L, 'free', 0), (s, x) -> named_struct('n', s.n + x + 3 - greatest(x, s.free), 'free', x + 3), s -> s.n)").alias("n_repeat_words"),
        *(["row"] if with_rows else []),
    )


def base_failed() -> Column:
    """Texts that no labels are needed for: fewer than 50 words, or over half of them in repeated sequences."""
    return F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")


def _likely_by_chance(rejected: str, good: str, limit: float) -> Column:
    """The chance that so few or fewer of the good texts are rejected if a share ``limit`` of all is: the binomial sum.

    Terms are added as logarithms, because the first ones vanish for many texts.
    """
    limit = f"{limit:.17g}D"
    odds = f"ln({limit} / (1 - {limit}))"
    return F.expr(
        f"""exp(aggregate(
            sequence(1L, greatest({rejected}, 1L)),
            named_struct('term', {good} * ln(1 - {limit}), 'total', {good} * ln(1 - {limit})),
            (s, i) -> if(i > {rejected}, s, named_struct(
                'term', s.term + ln(({good} - i + 1) / i) + {odds},
                'total', greatest(s.total, s.term + ln(({good} - i + 1) / i) + {odds})
                    + ln(1 + exp(-abs(s.total - s.term - ln(({good} - i + 1) / i) - {odds}))))),
            s -> s.total))"""
    )


def _first_step(rule: str) -> Column:
    """The first step at which a rule rejects a text; null if none does."""
    places = F.array(*(F.lit(i) for i, (name, _) in enumerate(STEPS) if name == rule))
    return F.get(places, F.size(F.filter(F.array(*map(F.lit, CUTOFFS)), lambda c: c >= F.expr(RULES[rule]))))


def choose_cutoffs(counts: DataFrame, labels: DataFrame, most_rejected: float = 0.02, error: float = 0.05) -> DataFrame:
    """(stratum, one cutoff per rule) from the measured texts and (id, good) labels.

    In every stratum with enough labels, at most a share ``most_rejected`` of good texts fails any
    rule, with a chance of ``error`` that this is wrong anywhere.  For the strata with fewer labels
    that holds of their texts taken together.  A rule without a safe cutoff has none (null).  Texts
    that fail the base rules are left out.
    """
    strata = counts.select("stratum").distinct()
    allowed = error / (strata.count() + 1)
    enough = math.log(allowed) / math.log(1 - most_rejected)
    good = counts.filter(~base_failed()).join(labels.filter("good").select("id").distinct(), "id", "left_semi")
    first = F.least(*map(_first_step, RULES))
    steps = stored(good.groupBy("stratum", first.alias("first")).agg(F.count("*").alias("texts")), "rejected-good-texts")
    sizes = steps.groupBy("stratum").agg(F.sum("texts").alias("good"))
    # strata without enough labels are searched as one, which has no name
    groups = stored(strata.join(sizes, "stratum", "left").select("stratum", F.when(F.col("good") >= enough, F.col("stratum")).alias("group")), "strata")
    tested = (
        steps.join(groups, "stratum")
        .groupBy("group")
        .agg(F.sum("texts").alias("good"), F.collect_list(F.struct("first", "texts")).alias("steps"))
        .select("group", "good", "steps", F.explode(F.sequence(F.lit(0), F.lit(len(STEPS) - 1))).alias("step"))
        .withColumn("rejected", F.expr("aggregate(filter(steps, s -> s.first <= step), 0L, (n, s) -> n + s.texts)"))
    )
    # above the limit itself no bound can hold, and the sum would be long
    by_chance = F.when(F.col("rejected") < F.col("good") * most_rejected, _likely_by_chance("rejected", "good", most_rejected)).otherwise(1.0)
    ends = tested.groupBy("group").agg(F.coalesce(F.min(F.when(by_chance > allowed, F.col("step"))), F.lit(len(STEPS))).alias("end"))
    cutoffs = [
        F.get(F.array(*map(F.lit, CUTOFFS)), F.size(F.filter(F.array(*(F.lit(i) for i, (name, _) in enumerate(STEPS) if name == rule)), lambda i: i < F.col("end"))) - 1).alias(rule)
        for rule in RULES
    ]
    found = ends.select(F.col("group").alias("of"), *cutoffs)
    return groups.join(found, F.col("group").eqNullSafe(F.col("of"))).select("stratum", *RULES)


def judged(counts: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """The measured texts with ``base_failed`` and ``kept``; strata without a cutoff fail the base rules only."""
    limits = cutoffs.select(F.col("stratum").alias("of"), *(F.col(rule).alias(f"most_{rule}") for rule in RULES))
    failed = base_failed()
    for rule, value in RULES.items():
        failed = failed | F.coalesce(F.expr(value) > F.col(f"most_{rule}"), F.lit(False))
    # one row per stratum: the hot ones are not shuffled, and Spark checks the size before it broadcasts
    joined = counts.join(limits, F.col("stratum") == F.col("of"), "left")
    return joined.select(*counts.columns, base_failed().alias("base_failed"), (~failed).alias("kept"))


def judge(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    stratum_column: str = "lang",
    with_rows: bool = False,
) -> DataFrame:
    """Measure every text, choose the cutoffs from (id, good) labels, and say which texts are kept.

    Repeated rows are returned as often as they come.  With ``with_rows`` the
    documents come along as the column ``row``, so that they can be filtered
    without being shuffled.
    """
    counts = stored(measured(documents, id_column, text_column, stratum_column, with_rows), "text-measures")
    # stored, the few cutoffs have a known size, and Spark broadcasts them instead of shuffling the documents
    return judged(counts, stored(choose_cutoffs(counts, labels), "cutoffs"))
