"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, folder)`` and returns a DataFrame over the whole
table: ``documents``, ``embeddings``, ``pages``, ``benchmark``, ``labels`` or
``conversations``, one Parquet table each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotscope.llm.decontamination import benchmark_matches
from slotscope.llm.filter_audit import filter_interactions
from slotscope.llm.license_scan import license_notices
from slotscope.llm.near_duplicates import near_duplicate_groups
from slotscope.llm.piece_encoding import read_model, with_decoded_text, with_piece_ids
from slotscope.llm.quality import quality_scores
from slotscope.llm.ring_sharding import with_shards
from slotscope.llm.source_mixing import mixed
from slotscope.llm.toxicity import held_out, toxicity_scores
from slotscope.llm.vector_search import quantized, top_k_products
from slotscope.llm.warc_archive import read_archive, write_archive
from slotscope.llm.whitening import whitened
from slotscope.session import scratch_path
from slotscope.sources.tables import table_path

SHARDS = 24
QUERY_EVERY = 50


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies over four-word shingles."""
    return near_duplicate_groups(table(spark, folder, "documents"), shingle_words=4, percent=80)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = quantized(table(spark, folder, "embeddings"), "vec_id", "embedding")
    queries = vectors.where(F.col("id") % QUERY_EVERY == 0)
    return top_k_products(queries, vectors, k=5).withColumnRenamed("id", "vec_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in a mix of all sources with smoothed weights."""
    docs = table(spark, folder, "documents").select("doc_id", "source")
    return mixed(docs)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 24 shards whose row counts differ by one at most."""
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    docs = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(content) + 8).cast("long").alias("size"), F.crc32(content).alias("text_crc32")
    )
    sharded = with_shards(docs, F.col("doc_id"), SHARDS, tie_columns=["text_crc32", "size"])
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a quarter of the labels is held out."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    scored = toxicity_scores(docs, labels)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC files in the shared folder and read back."""
    archive = scratch_path(spark, "warc")
    write_archive(table(spark, folder, "pages"), archive)
    return read_archive(spark, archive, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that carry a license notice, with the license."""
    return license_notices(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove in each of their 120 orders, for every source."""
    return filter_interactions(table(spark, folder, "documents"), table(spark, folder, "labels"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings, as whole numbers, on their eight principal components."""
    rows = quantized(table(spark, folder, "embeddings"), "vec_id", "embedding", scale=1024)
    shifted = rows.select("id", F.transform("vector", lambda x: x + 100_000).alias("vector"))
    return whitened(shifted, components=8).withColumnRenamed("id", "vec_id")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    model = read_model()
    encoded = with_piece_ids(table(spark, folder, "documents").select("doc_id", "text"), model).select("doc_id", "ids")
    return with_decoded_text(encoded, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
