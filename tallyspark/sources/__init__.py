"""Reading the store's tables and insert batches."""

from tallyspark.sources.store import Store, read_store, read_table

__all__ = ["Store", "read_store", "read_table"]
