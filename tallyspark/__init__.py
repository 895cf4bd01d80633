"""Retail-store analytics on Apache Spark.

Stored clients, products and sales are read as DataFrames; reports, data-quality
checks, loaders, streaming ingest and analytics are Spark jobs over them.
"""

__version__ = "0.1.0"
