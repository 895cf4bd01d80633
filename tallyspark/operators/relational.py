"""Filters, joins, aggregates and sorts the reports are made of.

Every join is a single-key equi-join from a sale to a client or product.  The
dimensions grow with the data, so they are not broadcast: each task holds its
share of them in a hash table, and the sales stream past it.  Sorted for a merge
join, the sales of one large client would fill a task's memory and spill.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.money import amount_when


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Filters and predicates


def filter_payment_method(sales: DataFrame, method: str) -> DataFrame:
    """Byte-exact equality: case, spaces and Unicode form all count."""
    return sales.filter(F.col("payment_method") == F.lit(method))


def filter_delivery(sales: DataFrame) -> DataFrame:
    """Sales whose delivery flag is true; NULL and false drop out."""
    return sales.filter(F.col("delivery_needed"))


def filter_client(sales: DataFrame, client_id: int) -> DataFrame:
    return sales.filter(F.col("client_id") == F.lit(int(client_id)).cast("bigint"))


def project_labels(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Select the labelled columns, renamed to their (Unicode, spaced) labels."""
    return df.select(*[F.col(c).alias(label) for c, label in labels.items()])


# Joins


def hashed(rows: DataFrame) -> DataFrame:
    """``rows`` as the side of a join that tasks hold in memory, for tables with few rows a key.

    The other side is neither sorted nor held, however many of its rows share a key.
    """
    return rows.hint("shuffle_hash")


def join_sales_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join; a sale with a NULL or unknown product drops out."""
    return sales.join(hashed(products), "product_id", "inner")


def join_star(sales: DataFrame, clients: DataFrame, products: DataFrame) -> DataFrame:
    """Three-way inner join; a sale missing either side drops out."""
    return sales.join(hashed(clients), "client_id", "inner").join(hashed(products), "product_id", "inner")


def left_join_client_sales(clients: DataFrame, sales: DataFrame) -> DataFrame:
    """Every client, with its sales if any."""
    return hashed(clients).join(sales, "client_id", "left")


def left_join_chain(clients: DataFrame, sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every client, its sales, and their products where the product exists.

    Products are joined first: their columns are shorter than clients' names, and the sales are shuffled once more.
    """
    found = left_join_client_sales(clients, sales.join(hashed(products), "product_id", "left"))
    return found.select("product_id", *dict.fromkeys(c for t in (clients, sales, products) for c in t.columns if c != "product_id"))


# Aggregates


def dealt_out(df: DataFrame, *cols: str) -> DataFrame:
    """The rows shuffled by ``cols`` into all ``spark.sql.shuffle.partitions``, to group them where few rows share a group.

    Grouping begins where the rows are read, which would hold, and spill, nearly all of them there
    only to send them on.  Dealt out first, they are grouped once, and the partitions aren't
    merged, so each task holds a small share of the table.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *cols)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows once, for tables in which few rows repeat."""
    return dealt_out(df, *df.columns).distinct()


def grouped_count(df: DataFrame, keys: Sequence[str], col: str, alias: str = "count") -> DataFrame:
    """COUNT(col) per group: NULLs are skipped, so an unmatched left row counts 0."""
    return df.groupBy(*keys).agg(F.count(F.col(col)).alias(alias))


def grouped_sum(df: DataFrame, keys: Sequence[str], exprs: dict[str, Column]) -> DataFrame:
    """Several sums in one pass; an all-NULL group sums to NULL."""
    return df.groupBy(*keys).agg(*[F.sum(e).alias(name) for name, e in exprs.items()])


def conditional_sum(
    df: DataFrame, keys: Sequence[str], col: str, values: dict[str, str], amount: Column
) -> DataFrame:
    """One summed column per category value: SUM(CASE WHEN col = v THEN amount ELSE 0)."""
    return df.groupBy(*keys).agg(
        *[F.sum(amount_when(F.col(col) == F.lit(v), amount)).alias(name) for name, v in values.items()]
    )


# Sorts and limits


def text_order(values: DataFrame, col: str, collation: str = "UNICODE") -> DataFrame:
    """(col, _order): a long that orders the distinct values of ``col`` as the collation does.

    Linguistic comparisons are costly, so only the distinct values are sorted
    with them: collation-equal values form one class, the classes are range
    partitioned and sorted, and each class's position
    (``monotonically_increasing_id`` grows with partition and position) is its
    order.  Rows are then sorted by a plain long.
    """
    keyed = values.select(col).filter(F.col(col).isNotNull()).distinct().select(
        col, F.collate(F.col(col), collation).alias("_class")
    )
    parts = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    classes = (
        keyed.select("_class")
        .distinct()
        .repartitionByRange(parts, "_class")
        .sortWithinPartitions("_class")
        .withColumn("_order", F.monotonically_increasing_id())
    )
    return keyed.join(classes, "_class").select(col, "_order")


def sort_by_text(
    df: DataFrame, col: str, *then: str, collation: str = "UNICODE", values: DataFrame | None = None
) -> DataFrame:
    """Ascending in a linguistic collation (NULLs last), then by tie-breakers.

    ``values`` (default ``df``) supplies the distinct texts to rank, e.g. the
    dimension the column comes from, so the sorted rows are not computed twice.
    """
    order = text_order(values if values is not None else df, col, collation)
    return (
        df.join(order, col, "left")
        .orderBy(F.col("_order").asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in then])
        .select(*df.columns)
    )


def sort_ascending(df: DataFrame, col: str, *then: str) -> DataFrame:
    return df.orderBy(F.col(col).asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in then])


def sort_descending(df: DataFrame, col: str, *then: str) -> DataFrame:
    return df.orderBy(F.col(col).desc_nulls_first(), *[F.col(c).asc_nulls_last() for c in then])


def limit_rows(df: DataFrame, n: int) -> DataFrame:
    """First n rows; after a sort this plans as a distributed top-n."""
    return df.limit(n)
