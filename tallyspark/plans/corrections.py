"""Sale lines that their sender changes, withdraws or sends again: one current sale per source line.

The stored table only grows: a merge appends the versions that are newer than
what it holds, withdrawals included, and readers take the newest of each line.
The order of merges does not matter, and a merge that was stopped half way is
completed by running it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import schema as S
from tallyspark.functions.times import utc_date

# What decides between two versions of a line, most important first.
PRECEDENCE = ["version", "received_at", "batch_id", "line_no"]


def newest_versions(versions: DataFrame) -> DataFrame:
    """The newest version of every source line, withdrawn ones included."""
    others = [c for c in S.SALE_LINE_VERSIONS_SCHEMA.fieldNames() if c not in ("source_line_id", *PRECEDENCE)]
    newest = versions.groupBy("source_line_id").agg(F.max(F.struct(*PRECEDENCE, *others)).alias("newest"))
    return newest.select("source_line_id", "newest.*").select(*S.SALE_LINE_VERSIONS_SCHEMA.fieldNames())


def merge_sale_corrections(spark: SparkSession, versions: DataFrame, path: str) -> DataFrame:
    """Merge line versions into the table stored at ``path`` and return its current sales."""
    spark.createDataFrame([], S.SALE_LINE_VERSIONS_SCHEMA).write.mode("ignore").parquet(path)
    held = newest_versions(spark.read.schema(S.SALE_LINE_VERSIONS_SCHEMA).parquet(path))
    held = held.select("source_line_id", F.struct(*PRECEDENCE).alias("_held"))
    newer = newest_versions(versions).join(held, "source_line_id", "left").filter(
        F.col("_held").isNull() | (F.struct(*PRECEDENCE) > F.col("_held"))
    )
    newer.drop("_held").write.mode("append").parquet(path)
    return current_sales(spark, path)


def current_sales(spark: SparkSession, path: str) -> DataFrame:
    """The stored table's sales as they stand: the newest version of each line that is not withdrawn."""
    newest = newest_versions(spark.read.schema(S.SALE_LINE_VERSIONS_SCHEMA).parquet(path))
    values = S.SALES_SCHEMA.fieldNames()[1:]
    return newest.filter(~F.coalesce("cancelled", F.lit(False))).select("source_line_id", "version", *values)


def monthly_revenue_restatements(versions: DataFrame, products: DataFrame) -> DataFrame:
    """Each month's sales and gross revenue as known when it closed and as known now, and the difference.

    A month closes when the next one begins (UTC).  Which version of a line stood then is looked
    up for every month that any of its versions names, so a line has few rows more than versions.
    """
    month = F.trunc("sale_date", "month")
    rows = versions.distinct().select("source_line_id", F.struct(*PRECEDENCE, "cancelled", "sale_date", "product_id", "quantity").alias("row"))
    months = versions.filter(F.col("sale_date").isNotNull()).select("source_line_id", month.alias("month")).distinct()
    in_time = utc_date("row.received_at") < F.add_months("month", 1)
    at_close = months.join(rows, "source_line_id").filter(in_time).groupBy("source_line_id", "month").agg(F.max("row").alias("row"))
    closing = at_close.filter(F.trunc("row.sale_date", "month") == F.col("month")).select("row.*", F.lit("closing").alias("known"))
    current = rows.groupBy("source_line_id").agg(F.max("row").alias("row")).select("row.*", F.lit("current").alias("known"))
    standing = closing.union(current).filter(~F.coalesce("cancelled", F.lit(False)) & F.col("sale_date").isNotNull())
    # units are summed before the join, so a popular product's sales are never shuffled by it
    units = standing.groupBy("known", month.alias("month"), "product_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").cast("decimal(18,0)").alias("units")
    )
    prices = products.distinct().groupBy("product_id").agg(F.sum("price").alias("price"))
    priced = units.join(prices, "product_id", "left").withColumn("gross", F.col("price") * F.col("units"))

    def total(known: str, column: str, kind) -> Column:
        return F.coalesce(F.sum(F.when(F.col("known") == known, F.col(column))), F.lit(0)).cast(kind).alias(f"{known}_{column}")

    sums = [total(known, column, kind) for column, kind in (("sales", "bigint"), ("gross", S.GROSS_SUM_TYPE)) for known in ("closing", "current")]
    found = priced.groupBy("month").agg(*sums)
    return found.withColumn("restated", (F.col("current_gross") - F.col("closing_gross")).cast(S.GROSS_SUM_TYPE))


# DuckDB statements stating the results over the line versions, for the tests.

MERGE_SALE_CORRECTIONS_SQL = """
SELECT source_line_id, version, sale_date, client_id, product_id, quantity, discount, payment_method,
       delivery_needed, delivery_cost
FROM (SELECT *, row_number() OVER (PARTITION BY source_line_id
        ORDER BY version DESC, received_at DESC, batch_id DESC, line_no DESC) AS place FROM sale_line_versions)
WHERE place = 1 AND cancelled IS NOT TRUE
"""

MONTHLY_REVENUE_RESTATEMENTS_SQL = """
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', sale_date) AS DATE) AS month FROM sale_line_versions
                WHERE sale_date IS NOT NULL),
seen AS (
  SELECT 'closing' AS known, month, v.*,
         row_number() OVER (PARTITION BY month, source_line_id
                            ORDER BY version DESC, received_at DESC, batch_id DESC, line_no DESC) AS place
  FROM months JOIN sale_line_versions v ON received_at < CAST(month + INTERVAL 1 MONTH AS TIMESTAMP)
  UNION ALL
  SELECT 'current', NULL, v.*,
         row_number() OVER (PARTITION BY source_line_id
                            ORDER BY version DESC, received_at DESC, batch_id DESC, line_no DESC)
  FROM sale_line_versions v),
sales AS (
  SELECT known, CAST(date_trunc('month', sale_date) AS DATE) AS month, product_id, quantity FROM seen
  WHERE place = 1 AND cancelled IS NOT TRUE AND sale_date IS NOT NULL
        AND (month IS NULL OR month = date_trunc('month', sale_date))),
prices AS (SELECT product_id, sum(price) AS price FROM (SELECT DISTINCT * FROM store_products) GROUP BY 1),
sums AS (
  SELECT month, count(*) FILTER (WHERE known = 'closing') AS closing_sales,
         count(*) FILTER (WHERE known = 'current') AS current_sales,
         coalesce(sum(price * quantity) FILTER (WHERE known = 'closing'), 0) AS closing_gross,
         coalesce(sum(price * quantity) FILTER (WHERE known = 'current'), 0) AS current_gross
  FROM sales LEFT JOIN prices USING (product_id) GROUP BY month)
SELECT *, current_gross - closing_gross AS restated FROM sums
"""
