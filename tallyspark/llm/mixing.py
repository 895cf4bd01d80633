"""Mix the sources of a corpus to target weights by repeating or leaving out whole documents.

Every source gets a target: its weight's share of all words, but at most
``most_copies`` times what the source has; what exceeds that is shared out again
by weight.  Within a source, a document is expected to be taken as often as its
length suggests: snippets teach a model little, so they are repeated less than
full texts.  The whole part of that expectation is certain.  For the rest,
Pareto order sampling ranks the documents by their random odds divided by the
odds of the chance they should have, and takes them in that order until the
source has the words it still lacks.

Everything is computed with DataFrame functions.  Sources are never gathered in
one task: words are summed over documents sorted by rank, in as many tasks as a
shuffle has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.sequence import running_total
from tallyspark.session import stored

WORD = "[^ \\t-\\r]+"

#: A text of this many words is expected half as often as a very long one of its source.
HALF_LENGTH = 50

#: Documents that may hold more than this share of their source's words, and more than SHORT words, are drawn first.
#: The others make up for them.
LONG_SHARE = 0.001
SHORT = 128


def sizes(documents: DataFrame, id_column: str, text_column: str, source_column: str, seed: int) -> DataFrame:
    """(id, source, size in words, size_class, drawn) of every row; null texts have no words.

    ``drawn`` lies between 0 and 1 and depends on the row's values only, so that a rerun draws the same.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    frame = documents.select(
        F.col(id_column).alias("id"),
        F.col(source_column).cast("string").alias("source"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column), text), 12).alias("hash"),
    )
    size_class = F.floor(F.log2(F.greatest("size", F.lit(1)))).cast("int")
    return frame.select("id", "source", "size", size_class.alias("size_class"), ((F.col("hash") + 0.5) / 2.0**52).alias("drawn"))


def source_targets(sources: DataFrame, weights: Sequence[float], most_copies: int) -> DataFrame:
    """Add ``target`` to (source, source_size): words shared out by weight, none above ``most_copies`` times its size.

    The weights are dealt to the sources in the order of their names' code points, null last, over and over.
    """
    places = running_total(sources.withColumn("one", F.lit(1)), "one", [F.col("source").asc_nulls_last()], name="place")
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    weighted = stored(places.select("source", "source_size", weight.alias("weight")), "source-weights")
    most = F.col("source_size") * most_copies
    # words per unit of weight: rises each time a source reaches its limit and leaves the rest to the others
    level, full = 0.0, -1
    while True:
        at_limit = F.col("weight") * level >= most
        row = weighted.agg(
            F.sum("source_size").alias("words"),
            F.count_if(at_limit).alias("full"),
            F.sum(F.when(at_limit, most)).alias("given"),
            F.sum(F.when(~at_limit, F.col("weight"))).alias("open"),
        ).first()
        if row["full"] == full or not row["open"]:
            break
        full, level = row["full"], (row["words"] - (row["given"] or 0)) / row["open"]
    return weighted.select("source", "source_size", F.least(most.cast("double"), F.col("weight") * level).alias("target"))


def expected_copies(classes: DataFrame, targets: DataFrame, most_copies: int) -> DataFrame:
    """How often the documents of each source and size class are taken: ``whole`` times for certain, once more by ``chance``.

    ``classes`` has the words of each (source, size_class), of which a source has at most 63.
    """
    typical = F.pow(F.lit(2.0), "size_class")
    liking = typical / (typical + HALF_LENGTH)
    longer = Window.partitionBy("source").orderBy(F.desc("size_class")).rowsBetween(Window.unboundedPreceding, -1)
    not_longer = Window.partitionBy("source").orderBy(F.desc("size_class")).rowsBetween(0, Window.unboundedFollowing)
    source = Window.partitionBy("source")
    joined = classes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    # longer texts reach the limit first; the level is where all expectations add up to the target
    given = F.coalesce(F.sum("words").over(longer), F.lit(0)) * most_copies
    level = (F.col("target") - given) / F.sum(liking * F.col("words")).over(not_longer)
    copies = F.least(F.lit(float(most_copies)), F.max("level").over(source) * liking)
    frame = joined.withColumn("level", level).withColumn("copies", copies).withColumn("whole", F.floor("copies"))
    frame = frame.withColumn("chance", F.col("copies") - F.col("whole"))
    is_long = typical * 2 > F.greatest(F.col("source_size") * LONG_SHARE, F.lit(SHORT))
    return frame.select(
        "source",
        "size_class",
        "source_size",
        "target",
        "whole",
        "chance",
        is_long.alias("long"),
        F.sum(F.when(is_long, F.col("chance") * F.col("words")).otherwise(0)).over(source).alias("lacking_long"),
        (F.col("target") - F.sum(F.col("whole") * F.col("words")).over(source)).alias("lacking"),
    )


def _odds(chance: str) -> Column:
    return F.col(chance) / (1 - F.col(chance))


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most_copies: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = 1,
) -> DataFrame:
    """(id, source, size, source_size, target, copies, taken) of every row of ``documents``.

    ``copies`` says how often the mix takes the document, ``taken`` how many words that makes.
    A source's taken words differ from its target by at most half a document, and its longest
    documents decide that only where it has few others.  Null and empty texts have size 0 and
    are never taken; a null source is a source of its own; rows with a null or repeated id are
    drawn one by one; an empty table gives an empty result.
    """
    sized = stored(sizes(documents, id_column, text_column, source_column, seed), "document-sizes")
    classes = stored(sized.groupBy("source", "size_class").agg(F.sum("size").alias("words")), "size-classes")
    sources = classes.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sources, weights, most_copies)
    # one row per source and class: stored, it has a known size, and Spark broadcasts it if that is small
    plans = stored(expected_copies(classes.filter("words > 0"), targets, most_copies), "expected-copies")

    keys = F.col("source").eqNullSafe(F.col("of")) & (F.col("size_class") == F.col("of_class"))
    chances = plans.select(F.col("source").alias("of"), F.col("size_class").alias("of_class"), "whole", "chance", "long")
    ranked = sized.filter("size > 0").join(chances, keys).drop("of", "of_class")
    ranked = ranked.withColumn("rank", F.when(F.col("chance") > 0, _odds("drawn") / _odds("chance")))
    order = [F.col("rank").asc_nulls_last(), "size", "id"]
    summed = running_total(ranked, "size", order, ["source", "long"], name="up_to")

    # a document is taken if more than half of it fits into what its source lacks
    middle = F.col("up_to") - F.col("size") / 2
    lacking = plans.groupBy(F.col("source").alias("of")).agg(*(F.first(c).alias(c) for c in ("source_size", "target", "lacking", "lacking_long")))
    budgets = stored(lacking, "lacking-words")
    same_source = F.col("source").eqNullSafe(F.col("of"))
    long = summed.filter("long").join(budgets, same_source).filter(F.col("rank").isNotNull() & (middle <= F.col("lacking_long")))
    long = long.groupBy(F.col("source").alias("with_long")).agg(F.sum("size").alias("taken_long"))
    budgets = budgets.join(long, F.col("of").eqNullSafe(F.col("with_long")), "left").drop("with_long")
    budgets = stored(budgets.withColumn("lacking_short", F.col("lacking") - F.coalesce("taken_long", F.lit(0))), "word-budgets")
    fits = F.col("rank").isNotNull() & (middle <= F.when(F.col("long"), F.col("lacking_long")).otherwise(F.col("lacking_short")))
    taken = summed.join(budgets, same_source).withColumn("copies", F.col("whole") + fits.cast("long"))

    empty = sized.filter("size = 0").join(targets.withColumnRenamed("source", "of"), same_source).withColumn("copies", F.lit(0).cast("long"))
    columns = ["id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")]
    return taken.select(*columns).unionByName(empty.select(*columns))
