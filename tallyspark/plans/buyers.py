"""How many different clients bought in any period, from one small summary per sale date.

A summary is a HyperLogLog sketch of a day's clients.  Sketches can be merged, and
merging one twice changes nothing, so a day's stored summaries may be added to in
any order and as often as a load is repeated.  A period is answered by merging the
sketches of its days; the sales are not read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# 2^14 registers: an error of about 1%, in at most 16 KB a day.
REGISTER_BITS = 14

DAILY_BUYERS = "sale_date date, buyers binary"

CALENDAR_PERIODS = ("month", "quarter", "year")


def add_daily_buyers(sales: DataFrame, path: str) -> None:
    """Summarize the clients of each sale date in ``sales`` and add that to the table stored at ``path``."""
    dated = sales.filter(F.col("sale_date").isNotNull())
    daily = dated.groupBy("sale_date").agg(F.hll_sketch_agg("client_id", REGISTER_BITS).alias("buyers"))
    daily.write.mode("append").parquet(path)


def daily_buyers(spark: SparkSession, path: str) -> DataFrame:
    """The summaries stored at ``path``, one row for each sale date."""
    stored = spark.read.schema(DAILY_BUYERS).parquet(path)
    return stored.groupBy("sale_date").agg(F.hll_union_agg("buyers").alias("buyers"))


def calendar_periods(days: DataFrame) -> DataFrame:
    """Every month, quarter and year with a sale date in ``days``, and the span from the first to the last one."""
    starts = F.explode(F.array(*(F.struct(F.trunc("sale_date", p).alias("start"), F.lit(n).alias("months")) for p, n in zip(CALENDAR_PERIODS, (1, 3, 12)))))
    calendar = days.select(starts.alias("p")).select(
        F.col("p.start").alias("period_start"), F.date_sub(F.add_months("p.start", F.col("p.months")), 1).alias("period_end")
    )
    whole = days.agg(F.min("sale_date").alias("period_start"), F.max("sale_date").alias("period_end"))
    return calendar.union(whole.filter(F.col("period_start").isNotNull())).distinct()


def distinct_buyers(spark: SparkSession, path: str, periods: Sequence[tuple] | None = None) -> DataFrame:
    """(period_start, period_end, clients) for each of ``periods``, both ends included; calendar periods by default.

    A period without sales has no clients.
    """
    daily = daily_buyers(spark, path)
    asked = calendar_periods(daily) if periods is None else spark.createDataFrame(periods, "period_start date, period_end date").distinct()
    ends = ["period_start", "period_end"]
    # by equal days, not by a range: the calendar bounds how many days the periods have together
    days = asked.filter("period_start <= period_end").select(*ends, F.explode(F.sequence(*ends)).alias("sale_date"))
    merged = days.join(daily, "sale_date").groupBy(*ends).agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("clients"))
    return asked.join(merged, ends, "left").select(*ends, F.coalesce("clients", F.lit(0)).cast("bigint").alias("clients"))
