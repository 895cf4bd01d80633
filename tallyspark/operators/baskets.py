"""Products that are often in the same basket, without pairing all products of large baskets.

A wholesale buyer's basket of n products has n²/2 pairs, few of which ever come
again.  So only small baskets are paired outright.  For large ones each product
keeps the list of those it is in.  Two products that share at least m of them
also share three within their lists without the last m - 3, since a list's end
can hold no more than m - 3 of the shared ones.  Products are therefore filed
under every three baskets of their shortened lists, and only those filed
together are compared.  What lies beside a product in very many large baskets is
counted in memory, for a block of products at a time, and only pairs that are
frequent leave the task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import stored

# Baskets with more products than this are large.
SMALL_BASKET = 32

# A product in more large baskets than this is not filed under all threes of them.
LONGEST_LIST = 16

# Products are filed under so many baskets at once.
FILED_UNDER = 3

# One task counts about so many places in baskets of common products, against so many of all products.
COMMON_BLOCK = 400_000
BLOCK = 2_000_000

_BASKET = ["client_id", "sale_date"]


def _paired(items: DataFrame, others: DataFrame, on: list[str]) -> DataFrame:
    """(product_a, product_b) for each two products with the same values of ``on``.

    Their number can be far above what Spark expects, so neither side is broadcast.
    """
    return items.hint("merge").join(others.withColumnRenamed("product_id", "_other"), on)


def _filed(lists: DataFrame, min_baskets: int) -> DataFrame:
    """Each product once for every few baskets of its list that a partner must share."""
    depth = min(FILED_UNDER, min_baskets)
    rows = lists.withColumn("_rest", F.slice("_baskets", 1, F.greatest(F.size("_baskets") - (min_baskets - depth), F.lit(0))))
    for i in range(depth):
        rows = rows.select("product_id", "_rest", *[f"_b{k}" for k in range(i)], F.posexplode("_rest").alias("_at", f"_b{i}"))
        rows = rows.withColumn("_rest", F.slice("_rest", F.col("_at") + 2, F.size("_rest"))).drop("_at")
    return rows.drop("_rest")


def _count_beside(min_baskets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Counts, for each common product of a block, how often others lie beside it.

    The first table has the common products' baskets, and rows with ``other`` that tell how many
    small baskets the two share.  The second has all products of the large baskets.
    """

    def count(known: pa.Table, items: pa.Table) -> pa.Table:
        paired = pc.is_valid(known.column("other"))
        small, common = known.filter(paired), known.filter(pc.invert(paired))
        beside, baskets = (items.column(c).to_numpy() for c in ("beside", "place"))
        codes, code = np.unique(np.concatenate((beside, small.column("other").to_numpy())), return_inverse=True)
        is_common = np.zeros(len(codes), bool)
        is_common[code[: len(beside)]] = items.column("is_common").to_numpy()
        order = np.argsort(baskets, kind="stable")
        baskets, placed = baskets[order], code[: len(beside)][order]

        def by_product(table: pa.Table, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
            products = table.column("product_id").to_numpy()
            order = np.argsort(products, kind="stable")
            return products[order], *(c[order] for c in columns)

        owners, begins, ends = by_product(
            common, *(np.searchsorted(baskets, common.column("basket").to_numpy(), side) for side in ("left", "right"))
        )
        small_owners, small_codes, small_counts = by_product(small, code[len(beside) :], small.column("baskets").to_numpy())
        found = []
        for product in np.unique(owners):
            own = slice(*np.searchsorted(owners, [product, product + 1]))
            counts = np.bincount(np.concatenate([placed[b:e] for b, e in zip(begins[own], ends[own])]), minlength=len(codes))
            more = slice(*np.searchsorted(small_owners, [product, product + 1]))
            counts[small_codes[more]] += small_counts[more]
            # two common products meet twice
            hits = np.flatnonzero((counts >= min_baskets) & (codes != product) & (~is_common | (codes > product)))
            found.append((np.minimum(codes[hits], product), np.maximum(codes[hits], product), counts[hits]))
        columns = [np.concatenate([f[i] for f in found] or [np.empty(0, np.int64)]).astype(np.int64) for i in range(3)]
        return pa.table(columns, names=["product_a", "product_b", "baskets"])

    return count


def _beside_common(in_large: DataFrame, small_pairs: DataFrame, min_baskets: int) -> DataFrame:
    """Frequent pairs with a product that ``in_large`` marks as common."""
    total, of_common = in_large.agg(F.count("*"), F.count_if("common")).first()
    blocks, common_blocks = 1 + total // BLOCK, 1 + of_common // COMMON_BLOCK

    def block(column: str, count: int):
        return F.pmod(F.xxhash64(column), F.lit(count))

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<long>"))

    owner = F.when(F.col("common_a"), F.col("product_a")).otherwise(F.col("product_b"))
    other = F.when(F.col("common_a"), F.col("product_b")).otherwise(F.col("product_a"))
    small = small_pairs.filter("common_a or common_b").select(
        F.lit(None).cast("long").alias("basket"), owner.alias("product_id"), other.alias("other"), "baskets"
    )
    small = small.withColumn("_block", block("other", blocks))
    nothing = F.lit(None).cast("long")
    common = in_large.filter("common").select("basket", "product_id", nothing.alias("other"), nothing.alias("baskets"), every(blocks).alias("_block"))
    known = common.union(small).withColumn("_common_block", block("product_id", common_blocks))
    items = in_large.select(
        F.col("basket").alias("place"), F.col("product_id").alias("beside"), F.col("common").alias("is_common"),
        block("product_id", blocks).alias("_block"), every(common_blocks).alias("_common_block"),
    )
    keys = ["_block", "_common_block"]
    return known.groupBy(*keys).cogroup(items.groupBy(*keys)).applyInArrow(
        _count_beside(min_baskets), "product_a long, product_b long, baskets long"
    )


def pairs_in_baskets(items: DataFrame, min_baskets: int) -> DataFrame:
    """(product_a, product_b, baskets) for products that share at least ``min_baskets`` baskets; product_a < product_b.

    ``items`` has each (client_id, sale_date, product_id) once, without NULLs.
    """
    items = stored(items, "basket-items")
    frequent = items.groupBy("product_id").count().filter(F.col("count") >= min_baskets).select("product_id")
    kept = items.join(frequent, "product_id", "left_semi")
    sizes = items.groupBy(*_BASKET).count()
    # written once, so that a basket keeps its number
    large = stored(sizes.filter(F.col("count") > SMALL_BASKET).select(*_BASKET, F.monotonically_increasing_id().alias("basket")), "large-baskets")

    small = kept.join(large, _BASKET, "left_anti")
    small_pairs = (
        _paired(small, small, _BASKET).filter("product_id < _other")
        .groupBy(F.col("product_id").alias("product_a"), F.col("_other").alias("product_b"))
        .agg(F.count(F.lit(1)).alias("baskets"))
    )
    small_pairs = stored(small_pairs, "small-basket-pairs")

    in_large = kept.join(large, _BASKET).select("basket", "product_id")
    common = in_large.groupBy("product_id").count().filter(F.col("count") > LONGEST_LIST).select("product_id")
    common = stored(common, "common-products").withColumn("common", F.lit(True))
    in_large = in_large.join(common, "product_id", "left").withColumn("common", F.coalesce("common", F.lit(False)))
    in_large = stored(in_large, "large-basket-items")
    for side in ("a", "b"):
        flag = common.select(F.col("product_id").alias(f"product_{side}"), F.col("common").alias(f"common_{side}"))
        small_pairs = small_pairs.join(flag, f"product_{side}", "left").withColumn(f"common_{side}", F.coalesce(f"common_{side}", F.lit(False)))
    beside_pairs = _beside_common(in_large, small_pairs, min_baskets)
    small_pairs = small_pairs.filter("not common_a and not common_b").drop("common_a", "common_b")

    lists = in_large.filter("not common").groupBy("product_id").agg(F.array_sort(F.collect_list("basket")).alias("_baskets"))
    lists = stored(lists, "basket-lists")
    filed = _filed(lists, min_baskets)
    together = _paired(filed, filed, [c for c in filed.columns if c != "product_id"]).filter("product_id < _other")
    candidates = together.select(F.col("product_id").alias("product_a"), F.col("_other").alias("product_b"))
    candidates = candidates.union(small_pairs.select("product_a", "product_b")).distinct()
    listed_pairs = (
        candidates.join(lists.select(F.col("product_id").alias("product_a"), F.col("_baskets").alias("_a")), "product_a")
        .join(lists.select(F.col("product_id").alias("product_b"), F.col("_baskets").alias("_b")), "product_b")
        .select("product_a", "product_b", F.size(F.array_intersect("_a", "_b")).cast("bigint").alias("baskets"))
    )
    rare_pairs = small_pairs.unionByName(listed_pairs).groupBy("product_a", "product_b").agg(F.sum("baskets").alias("baskets"))
    return rare_pairs.filter(F.col("baskets") >= min_baskets).unionByName(beside_pairs)
