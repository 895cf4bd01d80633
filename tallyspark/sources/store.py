"""The three stored tables as one bundle, read from Parquet with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyspark import schema as S
from tallyspark.operators.relational import distinct_rows


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``folder/name.parquet`` with the table's declared schema."""
    return spark.read.schema(S.SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Store:
    """Stored clients, products and sales, as they are (repeats included)."""

    clients: DataFrame
    products: DataFrame
    sales: DataFrame

    def distinct(self) -> "Store":
        """The same tables with exact repeated rows counted once."""
        return Store(self.clients.distinct(), self.products.distinct(), distinct_rows(self.sales))

    def table(self, name: str) -> DataFrame:
        return {S.CLIENTS: self.clients, S.PRODUCTS: self.products, S.SALES: self.sales}[name]


def read_store(spark: SparkSession, folder: str) -> Store:
    """Read the three stored tables from a folder of Parquet files."""
    return Store(
        read_table(spark, folder, S.CLIENTS),
        read_table(spark, folder, S.PRODUCTS),
        read_table(spark, folder, S.SALES),
    )
