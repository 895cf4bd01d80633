"""Connected components over links between 64-bit ids, without pairing the members of a group.

Links are rewritten round by round until every id points at the smallest id it
can reach.  A *large-star* step points each id's larger neighbours at its
smallest one, a *small-star* step does the same for its smaller neighbours; the
two alternate, so the number of rounds grows with the logarithm of the longest
chain.  No step makes more links than it was given, and a group's minimum is
pre-aggregated before the shuffle, so one group may hold most of the ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import stored


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Point every ``low`` at the smallest ``low`` of its ``high``."""
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    return (
        links.join(smallest, "high")
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
        .union(smallest.select("high", F.col("least").alias("low")))
        .filter("high <> low")
    )


def _past_neighbours(links: DataFrame) -> DataFrame:
    """Point every id's larger neighbours at the smallest of the id and its neighbours."""
    both = links.union(links.select("low", "high"))
    smallest = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
    return both.join(smallest, "high").filter("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))


def linked_groups(links: DataFrame, left: str, right: str) -> DataFrame:
    """(member, component) of every id with a link to another; component = smallest id reached."""
    pairs = links.filter(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("high"), F.least(left, right).alias("low")
    )
    pairs = stored(pairs.distinct(), "links")
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        pairs = stored(_towards_smallest(_past_neighbours(pairs).distinct()).distinct(), "links")
    roots = pairs.select(F.col("low").alias("member"), F.col("low").alias("component")).distinct()
    return pairs.select(F.col("high").alias("member"), F.col("low").alias("component")).union(roots)


def connected_components(edges: DataFrame, node: str, link: str) -> DataFrame:
    """(node, component) for every node with a link value; nodes that share a value are connected.

    Rows with a null node or link connect nothing and are left out.
    """
    known = edges.filter(F.col(node).isNotNull() & F.col(link).isNotNull()).select(node, link).distinct()
    smallest = known.groupBy(link).agg(F.min(node).alias("_smallest"))
    groups = linked_groups(known.join(smallest, link), node, "_smallest")
    return (
        known.select(node)
        .distinct()
        .join(groups.withColumnRenamed("member", node), node, "left")
        .select(node, F.coalesce("component", node).alias("component"))
    )
