"""Nearest neighbours by largest inner product, with multiprobe p-stable hashing.

Vectors get one more component that makes all of them equally long; after that
the largest inner product is the smallest distance.  A table projects vectors on
a few random directions and cuts each projection into intervals; the intervals
together name a bucket.  A query visits its own bucket and then those next to it,
in the order of how close it lies to the borders that it must cross for them:
the smaller the sum of squared distances to these borders, the likelier a bucket
holds near vectors.  What the buckets of all tables hold is compared exactly.

Queries meet a bucket's vectors as two blocks of numbers, and each meeting keeps
only the nearest ones, so no list of pairs arises.  A bucket's vectors are dealt in
chunks and its queries in blocks of bounded size, however many there are of either.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import stored


@dataclass(frozen=True)
class Tables:
    """Random directions (tables, hashes, components + 1), where intervals start, and how wide they are."""

    directions: np.ndarray
    shifts: np.ndarray
    width: float
    longest: float

    def places(self, vectors: np.ndarray, are_queries: bool) -> np.ndarray:
        """Projections in interval widths: (tables, vectors, hashes); queries have no length to make up for."""
        missing = 0.0 if are_queries else np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
        if are_queries:
            vectors = vectors * (self.longest / np.linalg.norm(vectors, axis=1, keepdims=True))
        longer = np.concatenate([vectors, np.broadcast_to(missing, len(vectors))[:, None]], axis=1)
        return np.einsum("vc,thc->tvh", longer, self.directions) / self.width + self.shifts[:, None]


def draw_tables(components: int, longest: float, tables: int, hashes: int, width: float, seed: int = 11) -> Tables:
    """``width`` is in units of the vectors' length over the square root of their components, a projection's usual size."""
    chance = np.random.default_rng(seed)
    directions = chance.normal(size=(tables, hashes, components + 1))
    return Tables(directions, chance.random((tables, hashes)), width * longest, longest)


def probes(places: np.ndarray, most: int) -> np.ndarray:
    """The intervals of the ``most`` likeliest buckets for each query of a table: (queries, buckets, hashes)."""
    own = np.floor(places)
    steps = np.array(list(itertools.product((-2, -1, 0, 1, 2), repeat=places.shape[1])))
    below = places - own
    far = np.zeros((len(places), len(steps)))
    for k in range(places.shape[1]):
        # squared distance to the interval that lies the given number of steps away
        gap = np.stack([below[:, k] + 1, below[:, k], np.zeros(len(places)), 1 - below[:, k], 2 - below[:, k]], axis=1)
        far += gap[:, steps[:, k] + 2] ** 2
    best = np.argsort(far, axis=1, kind="stable")[:, :most]
    return own[:, None] + steps[best]


def _nearest(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, own: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query's index, vector's index, inner product) of each query's nearest vectors, ties to smaller ids."""
    for start in range(0, len(queries), 256):
        part = queries[start : start + 256]
        rough = part @ vectors.T
        rough[own[start : start + 256, None] == ids] = -np.inf
        least = np.partition(rough, -most, axis=1)[:, -most] if len(ids) > most else np.full(len(part), -np.inf)
        # block products round differently by position, so whatever is that close is summed again in one fixed order
        query, vector = np.nonzero((rough >= least[:, None] - 1e-9 * (1 + np.abs(least[:, None]))) & (rough > -np.inf) if len(ids) > most else rough > -np.inf)
        exact = np.zeros(len(query))
        for a, b in zip(part.T, vectors.T):
            exact += a[query] * b[vector]
        order = np.lexsort((ids[vector], -exact, query))
        query, vector, exact = query[order], vector[order], exact[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query, "left")
        kept = rank < most
        yield query[kept] + start, vector[kept], exact[kept]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector) of the rows whose vector has only finite components, not all of them zero, and the usual number."""
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.filter(
        "id is not null and vector is not null and size(vector) > 0"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        " and exists(vector, x -> x <> 0)"
    )
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("vector") == (usual.n if usual else 0))


def nearest_neighbours(
    vectors: DataFrame,
    are_queries: str,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    neighbours: int = 20,
    tables: int = 1,
    hashes: int = 3,
    width: float = 1.5,
    buckets_visited: int = 36,
    chunk_rows: int = 20_000,
) -> DataFrame:
    """(query, rank, id, score) of each query's nearest other rows, by inner product in double precision.

    ``are_queries`` is an SQL condition on ``id``.  Ties go to the smaller id.
    Queries that meet fewer than ``neighbours`` rows in the buckets they visit are
    compared with all rows.  Null, zero and non-finite vectors, and those of
    another length than most, take no part; repeated rows are taken once.
    """
    spark = vectors.sparkSession
    rows = stored(usable_vectors(vectors, id_column, vector_column).dropDuplicates(["id"]), "vectors")
    shape = rows.agg(F.max(F.size("vector")), F.max(F.expr("sqrt(aggregate(vector, 0D, (s, x) -> s + x * x))")), F.count("*")).first()
    components, longest, total = shape[0] or 1, shape[1] or 1.0, shape[2]
    shared = spark.sparkContext.broadcast(draw_tables(components, longest, tables, hashes, width))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, places in enumerate(shared.value.places(_matrix(batch.column(1)), False) if batch.num_rows else ()):
                yield _addressed(batch, k, np.floor(places), np.arange(batch.num_rows))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1024) for i in range(0, batch.num_rows, 1024)):
                for k, places in enumerate(shared.value.places(_matrix(part.column(1)), True)):
                    visited = probes(places, buckets_visited)
                    yield _addressed(part, k, visited.reshape(-1, hashes), np.repeat(np.arange(len(visited)), visited.shape[1]))

    kind = "id long, vector array<double>, bucket long"
    filed, asked = rows.mapInArrow(file, kind), rows.filter(are_queries).mapInArrow(visit, kind)
    found = _meetings(filed, asked, chunk_rows, neighbours)
    # the tables may name a pair twice; its score is the same each time
    found = stored(found.distinct(), "neighbours")
    full = found.groupBy("query").count().filter(F.col("count") >= min(neighbours, max(0, total - 1)))
    short = rows.filter(are_queries).join(full, F.col("id") == F.col("query"), "left_anti")
    chunks = max(1, -(-total // chunk_rows))
    everywhere = short.select("id", "vector", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long"))).alias("bucket"))
    spread = rows.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(chunks)))
    rest = _meetings(spread, everywhere, chunk_rows, neighbours) if not short.isEmpty() else found.limit(0)
    ranked = found.union(rest).distinct().withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id")))
    return ranked.filter(F.col("rank") <= neighbours).select("query", "rank", "id", "score")


def _addressed(batch: pa.RecordBatch, table: int, intervals: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    """The given rows with one number for the table and intervals of a bucket."""
    bucket = np.full(len(intervals), table, np.int64)
    for k in range(intervals.shape[1]):
        bucket = bucket * 1_000_003 + intervals[:, k].astype(np.int64)
    taken = batch.take(pa.array(rows))
    return pa.RecordBatch.from_arrays([*taken.columns, pa.array(bucket)], ["id", "vector", "bucket"])


def _dealt(filed: DataFrame, asked: DataFrame, chunk_rows: int) -> tuple[DataFrame, DataFrame]:
    """Both sides with the chunk of rows and the block of queries that meet; every pair in a bucket meets once."""
    one, none = F.lit(1), F.lit(0)
    sides = filed.select("bucket", one.alias("rows"), none.alias("queries")).union(asked.select("bucket", none, one))
    sizes = sides.groupBy("bucket").agg(F.sum("rows").alias("rows"), F.sum("queries").alias("queries"))
    # only buckets beyond the chunk size are listed, at most one for every chunk_rows rows or queries
    large = sizes.filter(F.greatest("rows", "queries") > chunk_rows).select(
        F.col("bucket").alias("of"), F.ceil(F.col("rows") / chunk_rows).alias("chunks"), F.ceil(F.col("queries") / chunk_rows).alias("blocks")
    )
    large = stored(large, "large-buckets")

    def parts(name: str) -> Column:
        return F.greatest(F.coalesce(name, F.lit(0)), F.lit(1)).cast("long")

    def own(name: str) -> Column:
        return F.pmod(F.xxhash64("id"), parts(name))

    def each(name: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), parts(name) - 1))

    filed, asked = (side.join(large, F.col("bucket") == F.col("of"), "left") for side in (filed, asked))
    return (
        filed.select("id", "vector", "bucket", own("chunks").alias("chunk"), each("blocks").alias("block")),
        asked.select("id", "vector", "bucket", each("chunks").alias("chunk"), own("blocks").alias("block")),
    )


def _meetings(filed: DataFrame, asked: DataFrame, chunk_rows: int, neighbours: int) -> DataFrame:
    """(query, id, score): the nearest rows to each query in each bucket chunk it visits."""
    filed, asked = _dealt(filed, asked, chunk_rows)

    def meet(filed: pa.Table, asked: pa.Table) -> pa.Table:
        parts = []
        if filed.num_rows and asked.num_rows:
            filed = filed.sort_by("id")
            ids, own = filed.column("id").to_numpy(), asked.column("id").to_numpy()
            for query, vector, score in _nearest(_matrix(asked.column("vector")), _matrix(filed.column("vector")), ids, own, neighbours):
                parts.append(pa.table({"query": own[query], "id": ids[vector], "score": score}))
        empty = pa.table({"query": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return pa.concat_tables([empty, *parts])

    return filed.groupBy("bucket", "chunk", "block").cogroup(asked.groupBy("bucket", "chunk", "block")).applyInArrow(meet, "query long, id long, score double")
