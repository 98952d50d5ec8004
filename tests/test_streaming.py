"""Streaming jobs resume after a stop and end equal to the batch reports."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slotscope.plans import class_reports as cr
from slotscope.sources.ingest import parse_class_lines
from slotscope.sources.tables import read_table
from slotscope.sources.versions import read_latest
from slotscope.streaming import running as rn


def _land(lines, folder, parts):
    """Write the lines as ``parts`` arrival files, in received_at order."""
    ordered = lines.withColumn("_part", F.ntile(parts).over(Window.orderBy("received_at", "line_id")))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"arrival-{p:03d}")
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_resume_counts_every_line_once(spark, tiny_dir, tmp_path):
    lines = read_table(spark, tiny_dir, "section_lines")
    staged = tmp_path / "staged"
    landing = tmp_path / "landing"
    landing.mkdir()
    arrivals = _land(lines, str(staged), 4)

    def arrive(path):
        name = os.path.basename(path)
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.link(os.path.join(path, f), landing / f"{name}-{f}")

    output = str(tmp_path / "out")
    checkpoint = str(tmp_path / "ck")
    table = str(tmp_path / "typed")
    table_ck = str(tmp_path / "typed-ck")
    for batch in (arrivals[:2], arrivals[2:]):
        for path in batch:
            arrive(path)
        stream = rn.line_stream(spark, str(landing), max_files_per_trigger=1)
        rn.start_snapshots(
            rn.running_department_enrollment(stream), output, checkpoint, available_now=True
        ).awaitTermination()
        stream = rn.line_stream(spark, str(landing), max_files_per_trigger=1)
        rn.start_class_ingest(stream, table, table_ck, available_now=True).awaitTermination()

    expected = cr.department_enrollment(parse_class_lines(lines))
    assert _rows(read_latest(spark, output)) == _rows(expected)
    typed = spark.read.parquet(table)
    assert typed.count() == lines.count()
    assert _rows(typed) == _rows(parse_class_lines(lines))


def test_running_report_by_name_matches_batch(spark, tiny_dir, tmp_path):
    lines = read_table(spark, tiny_dir, "exam_lines")
    landing = str(tmp_path / "landing")
    lines.write.parquet(landing)
    output, checkpoint = str(tmp_path / "out"), str(tmp_path / "ck")
    rn.start_running_report(spark, "semester_exams", landing, output, checkpoint, available_now=True).awaitTermination()
    from slotscope.plans.exam_reports import semester_exams
    from slotscope.sources.ingest import parse_exam_lines

    assert _rows(read_latest(spark, output)) == _rows(semester_exams(parse_exam_lines(lines)))


def test_daily_arrivals_resume_over_both_schedules(spark, tiny_dir, tmp_path):
    from slotscope.plans.deliveries import daily_arrivals

    classes = read_table(spark, tiny_dir, "section_lines")
    exams = read_table(spark, tiny_dir, "exam_lines")
    class_landing, exam_landing = tmp_path / "classes", tmp_path / "exams"
    class_landing.mkdir()
    exam_landing.mkdir()
    class_parts = _land(classes, str(tmp_path / "staged-classes"), 2)
    exam_parts = _land(exams, str(tmp_path / "staged-exams"), 2)

    def arrive(path, landing):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.link(os.path.join(path, f), landing / f"{os.path.basename(path)}-{f}")

    output, checkpoint = str(tmp_path / "out"), str(tmp_path / "ck")
    for step in range(2):
        arrive(class_parts[step], class_landing)
        arrive(exam_parts[step], exam_landing)
        rn.start_daily_arrivals(
            spark, str(class_landing), str(exam_landing), output, checkpoint, available_now=True
        ).awaitTermination()
    assert _rows(read_latest(spark, output)) == _rows(daily_arrivals(classes, exams))


def test_catch_up_reads_a_table_stored_as_a_folder(spark, tiny_dir, tmp_path):
    from slotscope.streaming.catchup import stream_semester_exams

    folder = tmp_path / "data"
    read_table(spark, tiny_dir, "exam_lines").repartition(3).write.parquet(str(folder / "exam_lines.parquet"))
    from_folder = stream_semester_exams(spark, str(folder))
    assert _rows(from_folder) == _rows(stream_semester_exams(spark, tiny_dir))


def test_missing_files_resume_whatever_the_order_of_reading(spark, tiny_dir, tmp_path):
    from slotscope.plans.deliveries import file_arrivals, missing_files

    lines, terms = read_table(spark, tiny_dir, "section_lines"), read_table(spark, tiny_dir, "terms")
    landing, output, checkpoint = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    # Late lines are read first, and the rest after a stop.
    middle = lines.approxQuantile("line_id", [0.5], 0.1)[0]
    for part in (lines.where(F.col("line_id") > middle), lines.where(F.col("line_id") <= middle)):
        part.coalesce(2).write.mode("append").parquet(landing)
        arrivals = rn.running_file_arrivals(rn.line_stream(spark, landing, max_files_per_trigger=1))
        rn.start_snapshots(arrivals, output, checkpoint, finish=rn.alert_missing_files(terms), available_now=True).awaitTermination()
    alerts = _rows(read_latest(spark, output))
    assert alerts and alerts == _rows(missing_files(file_arrivals(lines), terms))
