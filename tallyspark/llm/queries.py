"""One entry point per operator: apply it to its whole table in a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import bpe, centroids, language, maxent, mixing, neighbours, packing, pii, quality, simhash, toxicity, warc
from tallyspark.session import stored


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def id_remainder(column: str, parts: int) -> str:
    """SQL for a stable split: the checksum of an id written as text, modulo ``parts``."""
    return f"crc32(cast({column} as string)) % {parts}"


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the fixed patterns' matches, and all spans."""
    documents = read(spark, folder, "documents")
    found = pii.find_personal_data(documents, pii.train(documents))

    def written(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.expr(f"size(filter(fixed, s -> s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in pii.KINDS]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(written("fixed"), 256).alias("base_sha256"), written("spans").alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(read(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), simhash.hexadecimal("fingerprint").alias("fingerprint"), F.col("component").alias("component_id"))


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document by corpus shares and by the language model; a tenth is held out."""
    found = maxent.score_texts(read(spark, folder, "documents"), f"{id_remainder('doc_id', 10)} = 0")
    return found.withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.pack_texts(stored(packing.token_counts(read(spark, folder, "documents")), "token-counts"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    decoded = bpe.decode(bpe.encode(read(spark, folder, "documents")))
    return decoded.select(
        F.col("id").alias("doc_id"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "labels").select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    found = quality.judge(read(spark, folder, "documents"), quality_labels(spark, folder))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(F.col("id").alias("doc_id"), *columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language; a fifth of the documents is held out from training."""
    documents = read(spark, folder, "documents")
    held_out = F.expr(f"{id_remainder('doc_id', 5)} = 0")
    model = language.train(documents.filter(~held_out))
    found, names = language.identify(documents.select("doc_id", "text"), model)
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col(names["language"]).alias("lang_pred"),
        F.col(names["score"]).alias("score"),
        F.col(names["rejected"]).alias("rejected"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probabilities of being toxic and of being toxic without any other merit, and the verdict.

    The labels table marks toxic and low-quality texts; their combinations are the
    chain's categories, the rarer one first.
    """
    documents = read(spark, folder, "documents")
    labels = read(spark, folder, "labels").select(
        F.col("doc_id").alias("id"),
        ((F.col("toxic") == 1) & (F.col("quality") == 0)).cast("int").alias("toxic_junk"),
        F.col("toxic").alias("toxic_text"),
    )
    chain = toxicity.train(documents, labels, ["toxic_junk", "toxic_text"])
    found = toxicity.score(documents, chain)
    return found.select(F.col("id").alias("doc_id"), "toxic_junk", F.col("toxic_text").alias("score"), (F.col("toxic_text") > chain.limits[1]).alias("toxic"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors to every twentieth one."""
    found = neighbours.nearest_neighbours(read(spark, folder, "embeddings"), "id % 20 = 0")
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its archive record tells it after a round trip; revisits take their size from the page they refer to."""
    records = warc.archive_pages(read(spark, folder, "pages"))
    records = stored(records.select("id", F.octet_length("payload").cast("long").alias("size"), "digest", "record_type", "refers_to"), "archive-records")
    sizes = records.filter("record_type = 'response'").groupBy(F.col("id").alias("of")).agg(F.max("size").alias("full_size"))
    joined = records.join(sizes, F.col("refers_to") == F.col("of"), "left")
    return joined.select(
        F.col("id").alias("page_id"),
        F.coalesce("full_size", "size").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, weighted 5, 2 and 1 in turn."""
    found = mixing.mix_sources(read(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source", "copies")


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster and squared distance to its centroid, with the sums of these."""
    return centroids.with_inertia(*centroids.cluster_vectors(read(spark, folder, "embeddings"))).withColumnRenamed("id", "vec_id")
