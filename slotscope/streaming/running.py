"""Reports kept current while schedule lines arrive, with Structured Streaming.

Delivered lines land as Parquet files in a folder; a file stream source picks
them up in arrival order.  Each running report is the batch report's own plan
applied to the stream (the same parse, filters and aggregate), so batch and
stream cannot drift apart.

* Typed rows are appended to a Parquet table by the file sink, whose commit
  log makes the output exactly-once across restarts.
* Aggregates run in ``complete`` mode: their state is one row per report key
  (never per line) and lives in the checkpointed state store.  Every
  micro-batch publishes the whole current result as a new version with
  ``foreachBatch``; a batch replayed after a restart publishes the same rows
  again, so no line counts twice.
* No watermark is set: a line counts whenever it arrives, however late.

Restarting a query with the same checkpoint folder resumes after the last
committed batch, with no line lost or counted twice.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from slotscope.operators.ranking import top_groups
from slotscope.plans import class_reports as cr
from slotscope.plans import exam_reports as er
from slotscope.plans.deliveries import arrivals_by_day, deliveries_by_day, file_arrivals, missing_files
from slotscope.sources.ingest import parse_class_lines, parse_exam_lines
from slotscope.sources.schemas import DELIVERED_LINES
from slotscope.sources.versions import remove_folder, write_version

KEPT_VERSIONS = 10


def line_stream(
    spark: SparkSession,
    path: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Delivered lines as a stream, read from Parquet files landing in ``path``
    with the fixed delivered-lines schema.  ``file_glob`` picks one table's
    files out of a shared folder."""
    reader = spark.readStream.schema(DELIVERED_LINES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def _start_ingest(
    typed: DataFrame, table: str, checkpoint: str, available_now: bool, interval: str | None
) -> StreamingQuery:
    writer = (
        typed.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start()


def start_class_ingest(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Append typed class rows to the Parquet table at ``table``."""
    return _start_ingest(parse_class_lines(lines), table, checkpoint, available_now, interval)


def start_exam_ingest(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Append typed exam rows to the Parquet table at ``table``."""
    return _start_ingest(parse_exam_lines(lines), table, checkpoint, available_now, interval)


def start_snapshots(
    aggregate: DataFrame,
    output: str,
    checkpoint: str,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Run a streaming aggregate in complete mode and publish the current
    result to ``output`` after every micro-batch.  ``finish`` turns the
    aggregate into the published result (e.g. a ranking of it).

    Each result is a new version (read it with ``versions.read_latest``), so
    readers never find a missing or half-written table.  A run removes its own
    versions once ``KEPT_VERSIONS`` newer ones exist."""
    written: deque[str] = deque()

    def publish(batch: DataFrame, epoch_id: int) -> None:
        written.append(write_version(finish(batch) if finish else batch, output))
        if len(written) > KEPT_VERSIONS:
            remove_folder(batch.sparkSession, written.popleft())

    writer = (
        aggregate.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start()


# --- running report plans ---------------------------------------------------


def running_department_enrollment(class_lines: DataFrame) -> DataFrame:
    return cr.department_enrollment(parse_class_lines(class_lines))


def running_building_sections(class_lines: DataFrame) -> DataFrame:
    return cr.building_sections(parse_class_lines(class_lines))


def running_weekday_meetings(class_lines: DataFrame) -> DataFrame:
    return cr.weekday_meetings(parse_class_lines(class_lines))


def running_semester_exams(exam_lines: DataFrame) -> DataFrame:
    return er.semester_exams(parse_exam_lines(exam_lines))


def rank_departments(totals: DataFrame, k: int = 10) -> DataFrame:
    """Ranking published from the running department totals."""
    return top_groups(totals, ["semester", "dept"], "enrollment", k)


def running_deliveries(class_lines: DataFrame, exam_lines: DataFrame) -> DataFrame:
    """Per-delivery line counts of both schedules (state: one row per
    delivery); ``arrivals_by_day`` rolls them up when publishing."""
    return deliveries_by_day(class_lines, exam_lines)


publish_daily_arrivals = arrivals_by_day


def running_file_arrivals(class_lines: DataFrame) -> DataFrame:
    """First and last arrival per term and department (state: one row for each)."""
    return file_arrivals(class_lines)


def alert_missing_files(terms: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Publishes the alerts that follow from all arrivals so far.

    They depend on when files were received, not on the order in which their
    lines were read, and each published version has every alert once.
    """
    return lambda arrivals: missing_files(arrivals, terms)


# Running reports a deployment can start by name: the schedule whose lines
# they read, the streaming aggregate, and the step that turns it into the
# published result.
RUNNING_REPORTS = {
    "department_enrollment": ("classes", running_department_enrollment, None),
    "building_sections": ("classes", running_building_sections, None),
    "weekday_meetings": ("classes", running_weekday_meetings, None),
    "top_department_enrollment": ("classes", running_department_enrollment, rank_departments),
    "semester_exams": ("exams", running_semester_exams, None),
}


def start_running_report(
    spark: SparkSession,
    name: str,
    landing: str,
    output: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a running report over Parquet files of delivered lines landing in
    ``landing``; restarting with the same ``checkpoint`` resumes it."""
    _, plan, finish = RUNNING_REPORTS[name]
    return start_snapshots(
        plan(line_stream(spark, landing)),
        output,
        checkpoint,
        finish=finish,
        available_now=available_now,
        interval=interval,
    )


def start_daily_arrivals(
    spark: SparkSession,
    class_landing: str,
    exam_landing: str,
    output: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Lines, files and deliveries received per UTC day, over class and exam
    line files landing in two folders.  State is one row per delivery; a
    day's row is updated whenever a late line arrives, never closed."""
    deliveries = running_deliveries(line_stream(spark, class_landing), line_stream(spark, exam_landing))
    return start_snapshots(
        deliveries,
        output,
        checkpoint,
        finish=publish_daily_arrivals,
        available_now=available_now,
        interval=interval,
    )
