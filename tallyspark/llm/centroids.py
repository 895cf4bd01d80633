"""Centroid clustering in exact integers, where vectors find their centroid by a bisector tournament.

Two centroids a and b are parted by their bisector: x is nearer to b exactly if
2x·(b-a) exceeds b·b - a·a.  The normals 2(b-a) and thresholds of all pairs are
computed once; then one linear test a rival decides who stays in, so k-1 tests
find the nearest of k centroids without a distance.  On the bisector the smaller
number wins.  Only the winner's distance is computed.

Each task adds up its vectors per centroid; the driver holds nothing but the
centroids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import stored

#: Components become integer multiples of 1/SCALE.
SCALE = 256

#: Larger integers could overflow 64 bits in a squared distance.
MOST = 1 << 27


def whole_vectors(column: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold ``dimensions`` finite numbers, and floor(SCALE * x) of those rows' components."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    fits = pc.fill_null(pc.equal(pc.list_value_length(column), dimensions), False).to_numpy(zero_copy_only=False)
    values = column.filter(pa.array(fits)).flatten().cast(pa.float64())
    scaled = np.floor(values.fill_null(np.nan).to_numpy(zero_copy_only=False) * SCALE).reshape(-1, dimensions)
    usable = (np.abs(scaled) <= MOST).all(axis=1)  # false for infinite and missing numbers
    fits[fits] = usable
    return fits, scaled[usable].astype(np.int64)


class Tournament:
    """The bisectors of all pairs of centroids, and the contest over them."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids**2).sum(axis=1)
        self.normals = 2 * (centroids[None, :, :] - centroids[:, None, :])
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The number of each vector's nearest centroid; of equally near ones, the smallest."""
        leader = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[leader, rival]) - self.thresholds[leader, rival]
            leader[side > 0] = rival
        return leader

    def distances(self, vectors: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        return ((vectors - self.centroids[numbers]) ** 2).sum(axis=1)


def _pieces(vectors: np.ndarray, rows: int = 8192) -> Iterator[np.ndarray]:
    for start in range(0, len(vectors), rows):
        yield vectors[start : start + rows]


def first_centroids(vectors: DataFrame, clusters: int, dimensions: int, seed: int) -> np.ndarray:
    """The usable vectors whose ids have the smallest hashes, in the order of these."""

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits, whole = whole_vectors(batch.column("vector"), dimensions)
            values = pa.ListArray.from_arrays(np.arange(len(whole) + 1, dtype=np.int32) * dimensions, whole.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("place").filter(pa.array(fits)), values], names=["place", "vector"])

    placed = vectors.select(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).alias("place"), "vector")
    chosen = placed.mapInArrow(usable, "place string, vector array<long>").orderBy(F.col("place").asc_nulls_last(), "vector").limit(clusters).collect()
    return np.array([row["vector"] for row in chosen], np.int64).reshape(-1, dimensions)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the floored mean of the vectors that are nearest to it; those without any stay."""
    dimensions = centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tournament = Tournament(centroids)
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for piece in _pieces(whole_vectors(batch.column("vector"), dimensions)[1]):
                nearest = tournament.nearest(piece)
                order = np.argsort(nearest, kind="stable")
                present, starts = np.unique(nearest[order], return_index=True)
                sums[present] += np.add.reduceat(piece[order], starts, axis=0)
                counts += np.bincount(nearest, minlength=len(counts))
        seen = np.flatnonzero(counts)
        offsets = np.arange(len(seen) + 1, dtype=np.int32) * dimensions
        columns = [pa.array(seen), pa.array(counts[seen]), pa.ListArray.from_arrays(offsets, sums[seen].ravel())]
        yield pa.RecordBatch.from_arrays(columns, names=["cluster", "n", "sums"])

    parts = vectors.select("vector").mapInArrow(add_up, "cluster long, n long, sums array<long>")
    exact = [F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(dimensions)]
    after = centroids.copy()
    for row in parts.groupBy("cluster").agg(F.sum("n").alias("n"), *exact).collect():
        after[row["cluster"]] = [int(row[f"s{i}"]) // row["n"] for i in range(dimensions)]
    return after


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 40,
    rounds: int = 5,
    dimensions: int = 64,
    seed: int = 2,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """(id, cluster, distance) of every usable vector, and the centroids, in multiples of 1/256.

    Distances are squared.  Vectors that are null, have another length, or hold a component that
    is null, not finite or beyond half a million are left out.  Repeated rows count as often as
    they come.  Fewer vectors than ``clusters`` give as many centroids as there are vectors; none
    give an empty result.
    """
    named = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    centroids = first_centroids(named, clusters, dimensions, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(named, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tournament = Tournament(centroids)
        for batch in batches:
            fits, whole = whole_vectors(batch.column("vector"), dimensions)
            ids, start = batch.column("id").filter(pa.array(fits)), 0
            for piece in _pieces(whole):
                numbers = tournament.nearest(piece)
                columns = [ids.slice(start, len(piece)), pa.array(numbers.astype(np.int32)), pa.array(tournament.distances(piece, numbers))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "cluster", "distance"])
                start += len(piece)

    kind = named.schema["id"].dataType.simpleString()
    return named.mapInArrow(assign, f"id {kind}, cluster int, distance long"), centroids


def with_inertia(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add each cluster's and the whole table's summed distance, and the digest of the cluster's centroid."""
    assigned = stored(assigned, "cluster-members")
    sums = {row["cluster"]: int(row["total"]) for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    # one row per centroid
    about = assigned.sparkSession.createDataFrame(
        [(number, total, sum(sums.values()), digests[number]) for number, total in sums.items()],
        "number int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(about), F.col("cluster") == F.col("number")).drop("number")
