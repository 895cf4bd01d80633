"""Bring a store up to date from its feeds: arriving sale lines and removal requests, in the order in which they came.

Every run writes a new version of the store: its clients, products and sales, and
the outcome of every sale line taken so far.  A version counts once its row is in
the list of versions, which is written last.  A run that stopped before leaves a
folder that nobody reads, and running it again takes the same lines; a run over
lines that a version already has takes none of them twice.

The order of lines and removals doesn't need a pass in order: an id is removed
once, at its first request, so a line's fate depends on that time alone.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import schema as S
from tallyspark.operators.sequence import number_rows
from tallyspark.plans.inserts import INSERTION_ORDER, coerce_sale_lines, first_copies, next_id
from tallyspark.plans.loading import check_sale_lines, checked_lines_sql
from tallyspark.session import stored
from tallyspark.sources.store import Store

OUTCOMES = (
    "batch_id bigint, line_no int, client_id bigint, product_id bigint, status string, violations array<string>, removed_at timestamp"
)


def _last_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """Number and folder of the newest complete version; None if there is none yet."""
    try:
        versions = spark.read.schema("number bigint, folder string").parquet(f"{root}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    last = versions.orderBy(F.desc("number")).first()
    return last and (last["number"], last["folder"])


def current_store(spark: SparkSession, root: str) -> Store:
    """The store as the newest version under ``root`` has it."""
    folder = _last_version(spark, root)[1]
    return Store(*(spark.read.schema(S.SCHEMAS[name]).parquet(f"{folder}/{name}") for name in S.STORED_TABLES))


def line_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What became of every line taken so far: 'stored', 'removed' later on, or 'quarantined' with the rules it broke."""
    found = spark.read.schema(OUTCOMES).parquet(f"{_last_version(spark, root)[1]}/outcomes")
    return found.drop("client_id", "product_id")


def _removals(requests: DataFrame, present: DataFrame, key: str) -> DataFrame:
    """(id, when it is removed) for the ids in ``present`` that are requested; later requests find nothing."""
    first = requests.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min("requested_at").alias(f"{key}_removed"))
    return first.join(present.select(key), key, "left_semi")


def _removed_at() -> Column:
    return F.least("client_id_removed", "product_id_removed")


def apply_store_feeds(spark: SparkSession, store: Store, sale_lines: DataFrame, requests: DataFrame, root: str) -> DataFrame:
    """Apply both feeds to the newest version under ``root``, or to ``store`` if there is none, and return all outcomes.

    A removal deletes its client or product and every sale stored by then that names it.  Lines
    that name it and arrive at the same time or later break the foreign key.
    """
    last = _last_version(spark, root)
    taken = None
    if last:
        store = current_store(spark, root)
        taken = spark.read.schema(OUTCOMES).parquet(f"{last[1]}/outcomes")
    removals = [
        (key, stored(_removals(requests, table, key), "removals"))
        for key, table in (("client_id", store.clients), ("product_id", store.products))
    ]

    def with_removals(rows: DataFrame) -> DataFrame:
        for key, removed in removals:
            rows = rows.join(removed, key, "left")
        return rows

    lines = first_copies(sale_lines)
    if taken is not None:
        lines = lines.join(taken.select("batch_id", "line_no"), ["batch_id", "line_no"], "left_anti")
    checked = with_removals(check_sale_lines(coerce_sale_lines(lines), store))
    gone = F.coalesce(_removed_at() <= F.col("received_at"), F.lit(False))
    broken = F.when(gone, F.array_sort(F.array_union("violations", F.array(F.lit("foreign_key"))))).otherwise(F.col("violations"))
    checked = stored(checked.withColumn("violations", broken), "checked-lines")
    valid = F.size("violations") == 0
    status = F.when(~valid, "quarantined").when(_removed_at().isNotNull(), "removed").otherwise("stored")
    outcomes = checked.withColumn("removed_at", F.when(valid, _removed_at())).withColumn("status", status)

    order = [F.col(c).asc() for c in INSERTION_ORDER]
    numbered = number_rows(checked.filter(valid), order, start=next_id(store.sales, "sale_id"), name="sale_id")
    columns = S.SALES_SCHEMA.fieldNames()
    kept = with_removals(store.sales).unionByName(numbered.select(*columns, "client_id_removed", "product_id_removed"))

    folder = f"{root}/{uuid.uuid4().hex}"
    for (key, removed), name, table in zip(removals, (S.CLIENTS, S.PRODUCTS), (store.clients, store.products)):
        table.join(removed, key, "left_anti").select(*table.columns).write.parquet(f"{folder}/{name}")
    kept.filter(_removed_at().isNull()).select(*columns).write.parquet(f"{folder}/{S.SALES}")
    fields = ["batch_id", "line_no", "client_id", "product_id", "status", "violations", "removed_at"]
    outcomes.filter(~valid).drop("removed_at", "client_id_removed", "product_id_removed").write.parquet(f"{folder}/quarantine")
    outcomes = outcomes.select(*fields)
    if taken is not None:
        # a sale that an earlier run stored can be removed now
        now = F.when(F.col("status") == "stored", _removed_at())
        earlier = with_removals(taken).withColumn("removed_at", F.coalesce("removed_at", now))
        earlier = earlier.withColumn("status", F.when(F.col("removed_at").isNotNull(), "removed").otherwise(F.col("status")))
        outcomes = outcomes.unionByName(earlier.select(*fields))
    outcomes.write.parquet(f"{folder}/outcomes")
    row = (last[0] + 1 if last else 0, folder)
    spark.createDataFrame([row], "number bigint, folder string").coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return line_outcomes(spark, root)


# DuckDB statement stating every line's outcome over the stored tables and both feeds, for the tests.

APPLY_STORE_FEEDS_SQL = f"""
WITH {checked_lines_sql()},
gc AS (SELECT client_id, min(requested_at) AS t FROM removal_requests
       WHERE client_id IN (SELECT client_id FROM store_clients) GROUP BY client_id),
gp AS (SELECT product_id, min(requested_at) AS t FROM removal_requests
       WHERE product_id IN (SELECT product_id FROM store_products) GROUP BY product_id),
r AS (SELECT v.*, least(gc.t, gp.t) AS gone FROM v LEFT JOIN gc USING (client_id) LEFT JOIN gp USING (product_id)),
f AS (SELECT batch_id, line_no, gone,
             CASE WHEN gone <= received_at THEN list_sort(list_distinct(list_append(violations, 'foreign_key')))
                  ELSE violations END AS violations FROM r)
SELECT batch_id, line_no,
       CASE WHEN len(violations) > 0 THEN 'quarantined' WHEN gone IS NOT NULL THEN 'removed' ELSE 'stored' END AS status,
       violations, CASE WHEN len(violations) = 0 THEN gone END AS removed_at
FROM f
"""
