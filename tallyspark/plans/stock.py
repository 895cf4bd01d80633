"""Which sales the recorded stock can serve, and which products deserve it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.relational import distinct_rows
from tallyspark.operators.sequence import running_total
from tallyspark.plans.analytics import price_per_product
from tallyspark.schema import GROSS_SUM_TYPE
from tallyspark.sources.store import Store


def allocate_stock_to_sales(store: Store) -> DataFrame:
    """Serve every product's sales from its stock in date order: units each sale gets and units it lacks.

    Products without a usable stock have none.  Sales without a product or a
    positive quantity need nothing and are left out.
    """
    sales = (
        distinct_rows(store.sales)
        .filter(F.col("product_id").isNotNull() & (F.col("quantity") > 0))
        .select("sale_id", "sale_date", "product_id", "quantity")
    )
    order = [F.col("sale_date").asc_nulls_last(), F.col("sale_id").asc(), F.col("quantity").asc()]
    wanted = running_total(sales, "quantity", order, partition_by=["product_id"], name="_wanted")
    stocks = store.products.groupBy("product_id").agg(F.max("stock_quantity").alias("_stock"))
    left = F.coalesce("_stock", F.lit(0)) - (F.col("_wanted") - F.col("quantity"))
    filled = F.greatest(F.least(F.col("quantity"), left), F.lit(0)).cast("int")
    return (
        wanted.join(stocks, "product_id", "left")
        .withColumn("filled_units", filled)
        .select(
            "sale_id", "sale_date", "product_id", "quantity", "filled_units",
            (F.col("quantity") - F.col("filled_units")).alias("missing_units"),
        )
    )


def product_abc_classes(store: Store, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Class products by gross revenue: A until ``a_percent`` of the total is reached, B until ``b_percent``, then C."""
    # units are summed before the join, so a popular product's sales are never shuffled
    units = distinct_rows(store.sales).groupBy("product_id").agg(F.sum("quantity").cast("decimal(18,0)").alias("units"))
    gross = (
        units.join(price_per_product(store.products), "product_id")
        .select("product_id", (F.col("price") * F.col("units")).cast(GROSS_SUM_TYPE).alias("gross_amount"))
        .filter(F.col("gross_amount") > 0)
    )
    order = [F.col("gross_amount").desc(), F.col("product_id").asc()]
    ranked = running_total(gross, "gross_amount", order, name="cumulative_amount")
    total = F.lit(ranked.agg(F.max("cumulative_amount")).first()[0]).cast(GROSS_SUM_TYPE)
    before = (F.col("cumulative_amount") - F.col("gross_amount")) * 100
    return ranked.select(
        "product_id",
        "gross_amount",
        F.col("cumulative_amount").cast(GROSS_SUM_TYPE).alias("cumulative_amount"),
        F.when(before < total * a_percent, "A").when(before < total * b_percent, "B").otherwise("C").alias("class"),
    )


# DuckDB statements stating each result over the stored tables, for the tests.

ALLOCATE_STOCK_TO_SALES_SQL = """
WITH stocks AS (
  SELECT product_id, greatest(max(stock_quantity), 0) AS stock FROM store_products GROUP BY product_id),
wanted AS (
  SELECT sale_id, sale_date, product_id, quantity,
         sum(quantity) OVER (PARTITION BY product_id ORDER BY sale_date NULLS LAST, sale_id, quantity
                             ROWS UNBOUNDED PRECEDING) - quantity AS earlier
  FROM (SELECT DISTINCT * FROM store_sales) WHERE product_id IS NOT NULL AND quantity > 0),
served AS (
  SELECT w.*, CAST(least(quantity, greatest(coalesce(stock, 0) - earlier, 0)) AS INTEGER) AS filled
  FROM wanted w LEFT JOIN stocks USING (product_id))
SELECT sale_id, sale_date, product_id, quantity, filled, quantity - filled FROM served
"""

PRODUCT_ABC_CLASSES_SQL = """
WITH gross AS (
  SELECT product_id, sum(price * quantity) AS gross
  FROM (SELECT DISTINCT * FROM store_sales) JOIN (SELECT DISTINCT * FROM store_products) USING (product_id)
  GROUP BY product_id HAVING gross > 0),
ranked AS (
  SELECT *, sum(gross) OVER (ORDER BY gross DESC, product_id ROWS UNBOUNDED PRECEDING) AS upto, sum(gross) OVER () AS total
  FROM gross)
SELECT product_id, gross, upto,
       CASE WHEN (upto - gross) * 100 < total * 80 THEN 'A' WHEN (upto - gross) * 100 < total * 95 THEN 'B' ELSE 'C' END
FROM ranked
"""
