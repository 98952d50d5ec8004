"""A stored current class schedule, updated by file deliveries.

A file delivered again replaces every row of its earlier delivery; rows of
other files stay.  The store is split into buckets by a hash of ``source_file``.
A merge writes a new version of the buckets that its files fall into and
leaves everything else alone; a bucket's rows are those of its latest complete
version.  So a merge that stops half-way changes nothing, and readers always see
a whole schedule.  Versions that were replaced stay until the owner of the store
archives them.

The number of buckets is chosen when the store is created and is part of its
folder names, so later merges always use the same one.

Merging is idempotent and order-independent: for every file only the lines of
its latest delivery (greatest ``received_at``) survive, and a line already
stored (same ``line_id``) is not stored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotscope.plans.deliveries import MERGED_COLUMNS
from slotscope.sources.ingest import class_fields
from slotscope.sources.versions import complete_versions, matching_paths, version_of, write_version

BUCKET = "file_bucket"


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("source_file"), F.lit(buckets)).cast("int")


def _latest_per_file(rows: DataFrame) -> DataFrame:
    """Rows of each file's latest delivery, one row per ``line_id``.

    The newest arrival per file is a one-row-per-file aggregate joined back
    with a semi join, so even a file holding a large share of all lines is
    spread over many tasks.
    """
    newest = rows.groupBy("source_file").agg(F.max("received_at").alias("received_at"))
    kept = rows.join(newest, on=["source_file", "received_at"], how="left_semi")
    return kept.dropDuplicates(["line_id"])


def _bucket_paths(spark: SparkSession, versions: str) -> dict[int, str]:
    """The folder with each bucket's current rows."""
    complete = complete_versions(spark, versions)
    folders = matching_paths(spark, f"{versions}/version=*/{BUCKET}=*")  # sorted, so the latest comes last
    return {int(path.rpartition("=")[2]): path for path in folders if version_of(path) in complete}


def _versions_folder(spark: SparkSession, store: str) -> str | None:
    return next(iter(matching_paths(spark, f"{store}/buckets=*")), None)


def merge_deliveries(spark: SparkSession, store: str, lines: DataFrame, buckets: int = 64) -> DataFrame:
    """Upsert delivered class lines into the store at ``store``; returns the
    store's current rows.

    ``buckets`` counts only when the store is created: pick it so that a bucket
    of the full schedule is a few gigabytes at most.
    """
    versions = _versions_folder(spark, store) or f"{store}/buckets={buckets}"
    bucket = _bucket(int(versions.rpartition("=")[2]))
    rows = class_fields(lines, keep=["line_no"]).select(*MERGED_COLUMNS)
    current = _bucket_paths(spark, versions)
    if current:
        # One row per bucket at most.  The bucket depends only on the file
        # name, so the lines are not parsed for this.
        touched = [row[0] for row in lines.select(bucket).distinct().collect()]
        stored = [current[b] for b in touched if b in current]
        if stored:
            rows = spark.read.parquet(*stored).select(*MERGED_COLUMNS).unionByName(rows)
    write_version(_latest_per_file(rows).withColumn(BUCKET, bucket), versions, partition_by=BUCKET)
    return read_store(spark, store)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The current rows of a schedule store."""
    versions = _versions_folder(spark, store)
    current = _bucket_paths(spark, versions) if versions else {}
    if not current:
        raise FileNotFoundError(f"{store} holds no schedule")
    return spark.read.parquet(*current.values()).select(*MERGED_COLUMNS)
