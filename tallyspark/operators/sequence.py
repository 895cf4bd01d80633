"""Dense numbering and rank counts that never put a whole table or group in one task.

A window without PARTITION BY runs in one task, and a window partitioned by a
hot key (one client with a third of all sales) runs that key in one task.  The
operators here range-partition the rows on the full sort order instead, so a hot
group is spread over many partitions, then add per-partition offsets:

1. ``repartitionByRange`` on (group, order) and sort within partitions;
2. ``monotonically_increasing_id`` then encodes (partition, position) of each
   row in that order; the result is checkpointed so both uses below see the
   same partitions even after an executor is lost;
3. rows before each partition (per group) are summed over a table with one
   row per partition (and group), which is small and bounded by the partition
   count, broadcast and joined back, and added to the position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.operators.relational import hashed
from tallyspark.session import shared_folder

_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _as_columns(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _ranged_checkpoint(df: DataFrame, sort_cols: list[Column], distinct: bool = False) -> DataFrame:
    shared_folder(df.sparkSession)
    rows = df.repartitionByRange(_partitions(df), *sort_cols)
    ranged = (
        (rows.distinct() if distinct else rows)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_rowid", F.monotonically_increasing_id())
    )
    return ranged.checkpoint(eager=True)


def _offsets(spark, counts: list, grouped: bool = False) -> DataFrame:
    """Rows before each partition (per group), from (partition, rows) or (partition, group, rows).

    One row per partition (and group present in it): a table bounded by the
    partition count, not by the data, joined back by broadcast.
    """
    running: dict = {}
    rows = []
    for row in sorted(counts, key=lambda r: r[0]):
        pid, key, n = (row[0], "", row[1]) if not grouped else (row[0], str(row[1]), row[2])
        rows.append((int(pid), key, int(running.get(key, 0))))
        running[key] = running.get(key, 0) + int(n or 0)
    return spark.createDataFrame(rows, "_pid bigint, _group string, _before bigint")


def number_rows(
    df: DataFrame,
    order_by: Sequence,
    partition_by: Sequence[str] = (),
    start: int = 1,
    name: str = "seq",
    distinct: bool = False,
) -> DataFrame:
    """Add ``name`` = start, start+1, ... in ``order_by`` order, restarting per group.

    ``order_by`` should be a total order (break ties with every column that can
    differ), otherwise tied rows are numbered in an arbitrary but fixed order.
    With ``distinct``, exact repeated rows count once; the sort brings them together anyway.
    """
    group_cols = list(partition_by)
    sort_cols = _as_columns([*group_cols, *order_by])
    ranged = _ranged_checkpoint(df, sort_cols, distinct)
    pid = F.shiftright("_rowid", _POSITION_BITS)
    position = F.col("_rowid").bitwiseAND(F.lit(_POSITION_MASK))
    if not group_cols:
        counts = ranged.groupBy(pid.alias("_pid")).count().collect()
        offsets = _offsets(df.sparkSession, [(r[0], r[1]) for r in counts]).drop("_group")
        numbered = ranged.withColumn("_pid", pid).join(F.broadcast(offsets), "_pid", "left").withColumn(
            name, F.lit(start).cast("bigint") + F.coalesce(F.col("_before"), F.lit(0)) + position
        )
        return numbered.drop("_rowid", "_pid", "_before")

    per_part = ranged.groupBy(pid.alias("_pid"), *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_rowid").alias("_first")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_pid", *group_cols, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    tagged = ranged.withColumn("_pid", pid)
    cond = [tagged["_pid"] == offsets["_pid"]] + [tagged[c].eqNullSafe(offsets[c]) for c in group_cols]
    joined = tagged.join(hashed(offsets), cond).select(
        *[tagged[c] for c in tagged.columns],
        (F.lit(start).cast("bigint") + offsets["_before"] + tagged["_rowid"] - offsets["_first"]).alias(name),
    )
    return joined.drop("_rowid", "_pid")


def rows_strictly_before(
    df: DataFrame, value: str, weight: str | None = None, name: str = "before", partition_by: str | None = None
) -> DataFrame:
    """For each distinct ``value`` (per group): total weight (or row count) of rows with a smaller value.

    Equal values always share a range partition, so ties get the same count.
    Several groups (e.g. several metrics stacked in one column) are ranked in
    one pass.  Returns one row per distinct non-NULL (group,) value.
    """
    w = F.col(weight) if weight else F.lit(1)
    keys = [partition_by] if partition_by else []
    hist = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.sum(w).cast("bigint").alias("_w"))
    )
    ranked = _ranged_checkpoint(hist, [*[F.col(k).asc() for k in keys], F.col(value).asc()])
    pid = F.shiftright("_rowid", _POSITION_BITS)
    totals = ranked.groupBy(pid.alias("_pid"), *keys).agg(F.sum("_w")).collect()
    offsets = _offsets(df.sparkSession, [tuple(r) for r in totals], grouped=bool(partition_by))
    group = F.col(partition_by).cast("string") if partition_by else F.lit("")
    within = Window.partitionBy(pid, *keys).orderBy("_rowid").rowsBetween(Window.unboundedPreceding, -1)
    tagged = ranked.withColumn("_pid", pid).withColumn("_group", group)
    return tagged.join(F.broadcast(offsets), ["_pid", "_group"], "left").select(
        *keys,
        value,
        (F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(F.sum("_w").over(within), F.lit(0))).alias(name),
    )


def running_total(
    df: DataFrame, value: str, order_by: Sequence, partition_by: Sequence[str] = (), name: str = "running_total"
) -> DataFrame:
    """Add ``name`` = the sum of ``value`` over the rows up to and including each, restarting per group.

    Of the groups in a partition only the first can have begun in an earlier
    one, so at most one carried sum per partition is joined back.
    """
    group_cols = list(partition_by)
    ranged = _ranged_checkpoint(df, _as_columns([*group_cols, *order_by]))
    tagged = ranged.withColumn("_pid", F.shiftright("_rowid", _POSITION_BITS))
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        tagged.groupBy("_pid", *group_cols)
        .agg(F.sum(value).alias("_sum"))
        .select(F.col("_pid").alias("_part"), *[F.col(c).alias(f"_of_{c}") for c in group_cols], F.sum("_sum").over(earlier).alias("_carried"))
        .filter(F.col("_carried").isNotNull())
    )
    same = [F.col("_pid") == F.col("_part")] + [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in group_cols]
    within = Window.partitionBy("_pid", *group_cols).orderBy("_rowid").rowsBetween(Window.unboundedPreceding, 0)
    total = F.coalesce("_carried", F.lit(0)) + F.coalesce(F.sum(value).over(within), F.lit(0))
    return tagged.join(F.broadcast(carried), same, "left").select(*df.columns, total.alias(name))


def max_of_earlier(df: DataFrame, order: str, value: str, name: str = "earlier_max") -> DataFrame:
    """Add ``name`` = the largest ``value`` over rows whose ``order`` is strictly smaller.

    ``order`` must be unique.  Rows are range partitioned on ``order``; each
    partition's own maximum is collected (one value per partition) and carried
    into the later partitions, and a window per partition adds the maximum of
    the earlier rows inside it.  NULL where no earlier row has a value.
    """
    ranged = _ranged_checkpoint(df, [F.col(order).asc()])
    pid = F.shiftright("_rowid", _POSITION_BITS)
    maxima = sorted((r[0], r[1]) for r in ranged.groupBy(pid).agg(F.max(value)).collect())
    carried, running = [], None
    for part, top in maxima:
        carried.append((part, running))
        if top is not None:
            running = top if running is None else max(running, top)
    value_type = df.schema[value].dataType
    carried_rows = df.sparkSession.createDataFrame(
        [(int(part), top) for part, top in carried],
        T.StructType([T.StructField("_pid", T.LongType()), T.StructField("_carried", value_type)]),
    )
    within = Window.partitionBy(pid).orderBy("_rowid").rowsBetween(Window.unboundedPreceding, -1)
    tagged = ranged.withColumn("_pid", pid).join(F.broadcast(carried_rows), "_pid", "left")
    return tagged.withColumn(name, F.greatest(F.col("_carried"), F.max(value).over(within))).drop(
        "_rowid", "_pid", "_carried"
    )
