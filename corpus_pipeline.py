"""Turn raw documents into packed training sequences, stage by stage.

Every stage works on all documents that the one before it kept.  Its result is
written to the shared folder and read again, so a lost executor costs at most one
stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import language, packing, pii, quality, queries, simhash
from tallyspark.llm.batches import free_name
from tallyspark.session import stored


def keep_known_languages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or without a language that the model is sure enough of."""
    found, names = language.identify(documents, language.train(documents))
    return found.filter(~F.col(names["rejected"])).select(*documents.columns)


def keep_good_texts(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality.judge(documents, queries.quality_labels(spark, folder), with_rows=True).filter("kept").select("row.*")


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Of near-duplicate documents, keep one row with the smallest id.

    Ids may be missing, repeated or used for several texts, so rows are told
    apart by a number of their own.
    """
    number = free_name(documents, "row_number")
    # stored, because the numbers would change if they were computed again
    numbered = stored(documents.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash.near_duplicates(numbered, number).select("id", "component")
    ids = numbered.select(F.col(number).alias("id"), F.struct(F.col("doc_id").isNull(), "doc_id", F.col(number).alias("number")).alias("place"))
    members = stored(groups.join(ids, "id"), "group-members")
    kept = members.groupBy("component").agg(F.min("place").alias("first"), F.count("*").alias("size")).filter("size > 1")
    copies = members.join(kept, "component").filter("id <> first.number").select(F.col("id").alias(number))
    return numbered.join(copies, number, "left_anti").select(*documents.columns)


def hide_personal_data(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count their characters anew."""
    clean = pii.without_personal_data(documents, pii.train(documents))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*documents.columns)


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Pack the texts into training sequences."""
    return packing.pack_texts(stored(packing.token_counts(documents), "token-counts"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    documents = queries.read(spark, folder, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
