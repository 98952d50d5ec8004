"""A corpus cleaned and arranged for training, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps;
``run`` writes every stage's result to the shared folder before the next reads
it, so a lost executor repeats one stage at most.  Only the last result stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotscope.llm.decontamination import without_benchmark
from slotscope.llm.jobs import SHARDS, table
from slotscope.llm.near_duplicates import near_duplicate_groups
from slotscope.llm.quality import quality_scores
from slotscope.llm.ring_sharding import with_shards
from slotscope.llm.source_mixing import in_mix_order
from slotscope.session import intermediate_tables, materialize, scratch_path
from slotscope.sources.versions import remove_folder

LOWEST_QUALITY = 0.3


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that are unlikely to be of good quality."""
    scores = quality_scores(docs, table(spark, folder, "labels"))
    poor = materialize(scores.where(F.col("score") < LOWEST_QUALITY).select(F.col("doc_id").alias("poor")).distinct(), "poor-documents")
    return docs.join(poor, F.col("doc_id") == F.col("poor"), "left_anti")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies.

    Of rows that repeat a doc_id the first in the order of the columns is kept.
    Only those rows are shuffled with their texts.
    """
    copies = materialize(near_duplicate_groups(docs).where("not kept").select(F.col("doc_id").alias("copy")).distinct(), "copies")
    ids = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    repeated = materialize(ids.where("n > 1").select(F.col("doc_id").alias("repeated")), "repeated-documents")
    is_repeated = F.col("doc_id") == F.col("repeated")
    rest = docs.join(copies, F.col("doc_id") == F.col("copy"), "left_anti")
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    firsts = rest.join(repeated, is_repeated, "left_semi").groupBy("doc_id").agg(F.min(whole).alias("row"))
    return rest.join(repeated, is_repeated, "left_anti").unionByName(firsts.select("row.*"))


def benchmark_free(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that hold a benchmark item."""
    return without_benchmark(docs, table(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, laid out so that sources alternate by their weights."""
    return in_mix_order(docs)


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their shard and slot.

    ``mix_file`` and ``mix_row`` give a document's place in the order of the
    stage before: sorted by them, each shard keeps the mix of sources.
    """
    placed = docs.withColumns({"mix_file": F.input_file_name(), "mix_row": F.monotonically_increasing_id()})
    return with_shards(placed, F.col("doc_id"), SHARDS)


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", benchmark_free),
    ("source mixing", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs, before = table(spark, folder, "documents"), None
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        with intermediate_tables(spark):
            stage(spark, docs, folder).write.parquet(path)
        if before:
            remove_folder(spark, before)
        docs, before = spark.read.parquet(path), path
    return docs
