"""Report files: line format, key order, one-file rankings, no overwrite."""

from __future__ import annotations

import glob
import os

import pytest

from slotscope import cli, jobs
from slotscope.plans.saved_reports import load_saved_report
from slotscope.sources.report_files import REPORT_FORMATS, read_report_lines, write_report


def _lines(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out += fh.read().splitlines()
    return out


def test_report_lines_are_sorted_by_key_bytes(spark, small_dir, tmp_path):
    out = str(tmp_path / "dept")
    write_report(jobs.department_enrollment(spark, small_dir), out, REPORT_FORMATS["department_enrollment"])
    lines = _lines(out)
    keys = [line.split("\t")[0].encode("utf-8") for line in lines]
    assert keys == sorted(keys)
    assert len(lines) == jobs.department_enrollment(spark, small_dir).count()
    assert all(line.split("\t")[1].lstrip("-").isdigit() for line in lines)


def test_refuses_to_overwrite(spark, small_dir, tmp_path):
    out = str(tmp_path / "dept")
    fmt = REPORT_FORMATS["department_enrollment"]
    write_report(jobs.department_enrollment(spark, small_dir), out, fmt)
    with pytest.raises(Exception):
        write_report(jobs.department_enrollment(spark, small_dir), out, fmt)


def test_all_reports_round_trip(spark, small_dir, tmp_path):
    out = str(tmp_path / "all")
    cli.run_all(spark, small_dir, out)
    for name, fmt in REPORT_FORMATS.items():
        folder = os.path.join(out, name)
        lines = _lines(folder)
        assert len(lines) == getattr(jobs, name)(spark, small_dir).count(), name
        if fmt.ranking:
            assert len(glob.glob(os.path.join(folder, "part-*"))) == 1
            scores = [float(line.rsplit(fmt.sep, 1)[1]) for line in lines]
            assert scores == sorted(scores, reverse=True)
        else:
            keys = [line.split(fmt.sep)[0].encode("utf-8") for line in lines]
            assert keys == sorted(keys)
        if fmt.value == "utilization":
            assert all("." in line.rsplit(fmt.sep, 1)[1] for line in lines)
    with pytest.raises(SystemExit):
        cli.run_all(spark, small_dir, out)


def test_written_lines_load_back(spark, small_dir, tmp_path):
    """A written report read back as saved-report lines gives the same rows."""
    out = str(tmp_path / "util")
    report = jobs.department_utilization(spark, small_dir)
    write_report(report, out, REPORT_FORMATS["department_utilization"])
    raw = spark.read.text(out).selectExpr(
        "monotonically_increasing_id() AS line_id", "'department_utilization' AS report",
        "'x' AS source_file", "0 AS line_no", "value")
    loaded = load_saved_report(raw).selectExpr("semester", "dimension AS dept", "score AS utilization")
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, report.collect()))
    assert read_report_lines(spark, out).count() == report.count()
    typed = read_report_lines(spark, out, value_type="double")
    assert sorted(r["value"] for r in typed.collect()) == sorted(r["utilization"] for r in report.collect())


def test_text_files_parse_like_the_table(spark, small_dir, tmp_path):
    """Lines written out as raw text files and read back give the same typed
    rows (ids and file metadata aside) as the stored lines table."""
    from pyspark.sql import functions as F

    from slotscope.sources.ingest import parse_class_lines
    from slotscope.sources.tables import read_lines, read_table

    lines = read_table(spark, small_dir, "section_lines")
    folder = str(tmp_path / "raw")
    # Two term folders, as deliveries are filed.
    lines.where("line_id % 2 = 0").select("value").write.text(os.path.join(folder, "term-a"))
    lines.where("line_id % 2 = 1").select("value").write.text(os.path.join(folder, "term-b"))
    from_text = parse_class_lines(read_lines(spark, folder, "section_lines"))
    from_table = parse_class_lines(lines)
    cols = [c for c in from_table.columns if c not in ("line_id", "source_file", "received_at")]
    assert from_text.select(F.count(F.lit(1))).first()[0] == lines.count()
    assert sorted(map(tuple, from_text.select(*cols).collect()), key=str) == sorted(
        map(tuple, from_table.select(*cols).collect()), key=str
    )
    assert from_text.select("line_id").distinct().count() == lines.count()


def test_saved_rankings_are_one_file_each(spark, small_dir, tmp_path):
    from slotscope.plans.saved_reports import rank_saved_report, write_rankings
    from slotscope.sources.tables import read_table

    ranked = rank_saved_report(read_table(spark, small_dir, "saved_reports"))
    out = str(tmp_path / "rankings")
    write_rankings(ranked, out)
    reports = {r["report"] for r in ranked.collect()}
    for report in reports:
        files = glob.glob(os.path.join(out, f"report={report}", "part-*"))
        assert len(files) == 1
        lines = _lines(os.path.join(out, f"report={report}"))
        separator = ";" if report == "section_enrollment" else "\t"
        scores = [float(line.rsplit(separator, 1)[1]) for line in lines]
        assert scores == sorted(scores, reverse=True) and len(scores) <= 10


def test_long_results_become_one_folder_per_report(spark, small_dir, tmp_path):
    out = str(tmp_path / "stored")
    cli.run_table(spark, "stored_exam_reports", small_dir, out)
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "report=*")))
    assert folders == ["report=building_exams", "report=department_exams", "report=semester_exams"]
    kept = str(tmp_path / "kept")
    cli.run_table(spark, "scheduled_sections", small_dir, kept)
    assert spark.read.parquet(kept).count() == jobs.scheduled_sections(spark, small_dir).count()
    with pytest.raises(Exception):
        cli.run_table(spark, "scheduled_sections", small_dir, kept)


def test_a_folder_of_parquet_parts_is_read_as_lines(spark, tiny_dir, tmp_path):
    from slotscope.sources.tables import read_lines, read_table

    lines = read_table(spark, tiny_dir, "exam_lines")
    folder = str(tmp_path / "landing")
    lines.write.parquet(folder)
    assert sorted(map(tuple, read_lines(spark, folder, "exam_lines").collect())) == sorted(
        map(tuple, lines.collect())
    )


def test_single_file_keeps_key_order(spark, small_dir, tmp_path):
    out = str(tmp_path / "one")
    write_report(
        jobs.building_sections(spark, small_dir), out, REPORT_FORMATS["building_sections"], single_file=True
    )
    parts = glob.glob(os.path.join(out, "part-*"))
    assert len(parts) == 1
    keys = [line.split("\t")[0].encode("utf-8") for line in _lines(out)]
    assert keys == sorted(keys) and len(keys) == jobs.building_sections(spark, small_dir).count()
