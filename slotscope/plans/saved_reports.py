"""Read saved report lines back into rows, and re-rank them.

Report files hold ``semester_dimension<TAB>number`` lines, or
``semester_title;number`` for the section enrollment ranking.  The key splits
at its first ``_``; the dimension may itself contain ``_``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Report whose lines use ';' between key and number; all others use a tab.
SEMICOLON_REPORTS = ["section_enrollment"]

DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def parse_saved_lines(saved: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per saved line: its semester, dimension and numeric score
    (null when the text after the separator is not a decimal number or there
    is no separator).  Text is kept as written; ``keep`` names further columns to carry."""
    sep = F.when(F.col("report").isin(*SEMICOLON_REPORTS), F.lit(";")).otherwise(F.lit("\t"))
    parts = F.split(F.col("value"), sep, 3)
    key = F.get(parts, 0)
    score_text = F.get(parts, 1)
    key_parts = F.split(key, "_", 2)
    return saved.select(
        "line_id",
        "report",
        "source_file",
        F.get(key_parts, 0).alias("semester"),
        F.get(key_parts, 1).alias("dimension"),
        F.when(score_text.rlike(DECIMAL_PATTERN), score_text.try_cast("double")).alias("score"),
        key.alias("key"),
        *keep,
    )


def load_saved_report(saved: DataFrame) -> DataFrame:
    """Saved report lines as ``(line_id, report, source_file, semester,
    dimension, score)``."""
    return parse_saved_lines(saved).drop("key")


def saved_report_changes(saved: DataFrame) -> DataFrame:
    """Keys added, removed or changed between each run of a report and the run
    before it.

    A run is one ``source_file`` of a report; runs follow each other by name.
    Within a run the last line of a key counts, and lines without a score do
    not.  Every score is sent to its own run as the new value and to the
    following run as the old one, so one grouping compares all runs.
    """
    runs = saved.select("report", "source_file").distinct()
    in_order = Window.partitionBy("report").orderBy("source_file")  # one row per run
    runs = runs.select(
        "report",
        "source_file",
        F.lag("source_file").over(in_order).isNotNull().alias("_compared"),
        F.lead("source_file").over(in_order).alias("_next"),
    )
    place = F.struct("line_no", "line_id")
    scores = (
        parse_saved_lines(saved, keep=["line_no"])
        .where(F.col("score").isNotNull())
        .groupBy("report", "source_file", "semester", "dimension")
        .agg(F.max_by("score", place).alias("score"))
        .join(runs, ["report", "source_file"])
    )
    nothing = F.lit(None).cast("double")
    seen = F.array(
        F.struct(F.when(F.col("_compared"), F.col("source_file")).alias("run"), nothing.alias("old"), F.col("score").alias("new")),
        F.struct(F.col("_next").alias("run"), F.col("score").alias("old"), nothing.alias("new")),
    )
    compared = (
        scores.select("report", "semester", "dimension", F.inline(seen))
        .where(F.col("run").isNotNull())
        .groupBy("report", F.col("run").alias("source_file"), "semester", "dimension")
        .agg(F.max("old").alias("old_score"), F.max("new").alias("new_score"))
        .where(~F.col("old_score").eqNullSafe(F.col("new_score")))
    )
    change = F.when(F.col("old_score").isNull(), "added").when(F.col("new_score").isNull(), "removed").otherwise("changed")
    return compared.select(
        "report", "source_file", "semester", "dimension", change.alias("change"), "old_score", "new_score"
    )


def rank_saved_report(saved: DataFrame, k: int = 10) -> DataFrame:
    """Per report name, the k highest distinct scores, one line each (ties on
    a score go to the greatest key in byte order), ranked from 1.

    Scores are first reduced to one row per (report, score); the ranking
    window then keeps k rows per report, and Spark pushes that limit below
    the exchange (a per-partition group limit), so a large report never has
    all its scores sorted in one task.
    """
    rows = parse_saved_lines(saved).where(F.col("score").isNotNull())
    per_score = rows.groupBy("report", "score").agg(
        F.max_by(F.struct("semester", "dimension"), F.col("key")).alias("_w")
    )
    w = Window.partitionBy("report").orderBy(F.col("score").desc())
    ranked = per_score.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select(
        "report",
        "rank",
        F.col("_w.semester").alias("semester"),
        F.col("_w.dimension").alias("dimension"),
        "score",
    ).orderBy("report", "rank")


def write_rankings(ranked: DataFrame, output: str) -> None:
    """Write each report's ranking as one file of lines in that report's own
    format, highest score first, under ``output/report=<name>/``.

    Rankings are at most k rows per report, so one task per report is a
    bounded amount of work.
    """
    key = F.concat_ws("_", F.col("semester"), F.col("dimension"))
    separator = F.when(F.col("report") == "section_enrollment", ";").otherwise("\t")
    # Counts print as 663, utilizations as 5.0.
    whole = ~F.col("report").contains("utilization") & (F.col("score") == F.floor("score"))
    score = F.when(whole, F.col("score").cast("bigint").cast("string")).otherwise(F.col("score").cast("string"))
    lines = ranked.select("report", "rank", F.concat(key, separator, score).alias("line"))
    (
        lines.repartition("report")
        .sortWithinPartitions("report", "rank")
        .select("report", "line")
        .write.mode("errorifexists")
        .partitionBy("report")
        .text(output)
    )
