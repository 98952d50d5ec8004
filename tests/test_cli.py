"""The command-line entry point runs a report end to end in its own process."""

from __future__ import annotations

import glob
import os
import subprocess
import sys


def test_report_command(small_dir, tmp_path):
    out = str(tmp_path / "dept")
    env = dict(os.environ)
    env["PYTHONPATH"] = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    cmd = [sys.executable, "-m", "slotscope", "--master", "local[2]", "report", "department_enrollment", small_dir, out]
    subprocess.run(cmd, check=True, env=env, timeout=600, capture_output=True)
    lines = []
    for part in sorted(glob.glob(os.path.join(out, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            lines += fh.read().splitlines()
    assert lines and all("\t" in line for line in lines)
    again = subprocess.run(cmd, env=env, timeout=600, capture_output=True)
    assert again.returncode != 0


def test_every_job_is_listed_with_its_purpose():
    from slotscope.cli import job_catalog

    catalog = job_catalog()
    assert "department_enrollment" in catalog and "stream_department_enrollment" in catalog
    assert all(catalog.values())


def test_stream_command_catches_up_and_resumes(spark, tiny_dir, tmp_path):
    from slotscope.sources.ingest import parse_exam_lines
    from slotscope.sources.tables import read_table

    lines = read_table(spark, tiny_dir, "exam_lines")
    landing = str(tmp_path / "landing")
    lines.write.parquet(landing)
    table, checkpoint = str(tmp_path / "typed"), str(tmp_path / "ck")
    env = dict(os.environ)
    env["PYTHONPATH"] = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    cmd = [sys.executable, "-m", "slotscope", "--master", "local[2]", "stream", "ingest-exams",
           landing, table, checkpoint, "--once"]
    for _ in range(2):  # the second run resumes and finds nothing new
        subprocess.run(cmd, check=True, env=env, timeout=600, capture_output=True)
    typed = spark.read.parquet(table)
    assert typed.count() == lines.count()
    assert sorted(map(tuple, typed.collect()), key=str) == sorted(
        map(tuple, parse_exam_lines(lines).collect()), key=str
    )


def test_ingest_and_rejects_commands_write_tables(spark, small_dir, tmp_path):
    from slotscope import cli, jobs

    typed, rejects = str(tmp_path / "typed"), str(tmp_path / "rejects")
    assert cli.main(["ingest", "classes", small_dir, typed]) == 0
    assert cli.main(["rejects", "exams", small_dir, rejects]) == 0
    assert spark.read.parquet(typed).count() == jobs.ingest_class_schedule(spark, small_dir).count()
    assert spark.read.parquet(rejects).count() == jobs.exam_line_rejects(spark, small_dir).count()


def test_merge_command_is_idempotent(spark, tiny_dir, tmp_path):
    from slotscope import cli, jobs
    from slotscope.plans.schedule_store import read_store

    store = str(tmp_path / "store")
    expected = sorted(map(tuple, jobs.merge_schedule_deliveries(spark, tiny_dir).collect()), key=str)
    for _ in range(2):
        assert cli.main(["merge", tiny_dir, store]) == 0
        assert sorted(map(tuple, read_store(spark, store).collect()), key=str) == expected


def test_rank_saved_command_writes_one_file_per_report(spark, small_dir, tmp_path):
    from slotscope import cli

    out = str(tmp_path / "ranked")
    assert cli.main(["rank-saved", small_dir, out]) == 0
    folders = glob.glob(os.path.join(out, "report=*"))
    assert folders and all(len(glob.glob(os.path.join(f, "part-*"))) == 1 for f in folders)
