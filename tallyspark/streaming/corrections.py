"""How long each version of a sale line stood before the next one, measured as the lines arrive.

The stream of versions is joined to itself, each version with its successor.  Which
of the two comes first, and how much later the other one comes, doesn't matter: the
state keeps every version, on disk in sessions built by ``tallyspark.session``.  A
version that is sent again joins again, so readers take the earliest arrival of
both; the rows are the same however the stream is cut or restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.times import utc_date
from tallyspark.streaming.ingest import LineSource, run_available

PAIRS = "source_line_id bigint, version int, arrived_at timestamp, next_arrived_at timestamp"


def correction_delays(spark: SparkSession, source: LineSource, out: str, checkpoint: str) -> DataFrame:
    """(source_line_id, version, arrived_at, next_arrived_at, delay_days) of each version that was followed by the next."""
    versions = source.read(spark).select("source_line_id", "version", F.col("received_at").alias("arrived_at"))
    successors = source.read(spark).select(
        "source_line_id", (F.col("version") - 1).alias("version"), F.col("received_at").alias("next_arrived_at")
    )
    pairs = versions.join(successors, ["source_line_id", "version"])
    run_available(pairs.writeStream.format("parquet").option("path", out), checkpoint)
    found = spark.read.schema(PAIRS).parquet(out).groupBy("source_line_id", "version")
    first = found.agg(F.min("arrived_at").alias("arrived_at"), F.min("next_arrived_at").alias("next_arrived_at"))
    return first.withColumn("delay_days", F.datediff(utc_date("next_arrived_at"), utc_date("arrived_at")))


# DuckDB statement stating the final result over all line versions, for the tests.

CORRECTION_DELAYS_SQL = """
WITH v AS (SELECT source_line_id, version, min(received_at) AS arrived_at FROM sale_line_versions GROUP BY ALL)
SELECT a.source_line_id, a.version, a.arrived_at, b.arrived_at,
       CAST(datediff('day', CAST(a.arrived_at AS DATE), CAST(b.arrived_at AS DATE)) AS INTEGER)
FROM v a JOIN v b ON a.source_line_id = b.source_line_id AND b.version = a.version + 1
"""
