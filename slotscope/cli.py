"""Command-line entry point: run reports and jobs given input and output paths.

    python -m slotscope list
    python -m slotscope report department_enrollment IN OUT
    python -m slotscope all IN OUT
    python -m slotscope ingest classes IN OUT
    python -m slotscope rejects exams IN OUT
    python -m slotscope merge IN STORE
    python -m slotscope rank-saved IN OUT
    python -m slotscope table scheduled_sections IN OUT
    python -m slotscope stream department_enrollment LANDING OUT CHECKPOINT [--once]
    python -m slotscope stream ingest LANDING TABLE CHECKPOINT [--once]
    python -m slotscope stream ingest-exams LANDING TABLE CHECKPOINT [--once]
    python -m slotscope stream daily_arrivals LANDING OUT CHECKPOINT --exam-landing EXAMS

``IN`` is a data folder holding the delivered-lines tables
(``section_lines.parquet``, ``exam_lines.parquet``), a Parquet table of
delivered lines, or a folder of raw comma-separated text files.  Outputs
that already exist are never overwritten.  Run it with ``spark-submit`` on a
cluster (``spark.checkpoint.dir`` must name a shared folder for the jobs
that store intermediate tables) or with plain ``python`` for a local run.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

from pyspark.sql import SparkSession

from slotscope import jobs
from slotscope.plans import quality
from slotscope.plans import report_suite as suite
from slotscope.plans import saved_reports
from slotscope.plans.schedule_store import merge_deliveries
from slotscope.session import build_session, materialize, path_exists
from slotscope.sources.report_files import REPORT_FORMATS, write_report, write_table
from slotscope.sources.tables import read_lines, read_table
from slotscope.streaming import running

CLASS_TABLE = "section_lines"
EXAM_TABLE = "exam_lines"


def run_report(spark: SparkSession, name: str, source: str, output: str) -> None:
    """One report from delivered lines, written as text lines."""
    if name not in REPORT_FORMATS:
        raise SystemExit(f"unknown report {name!r}; choose from {sorted(REPORT_FORMATS)}")
    report = getattr(jobs, name)(spark, source)
    write_report(report, output, REPORT_FORMATS[name])


def run_all(spark: SparkSession, source: str, output: str) -> None:
    """All twenty reports in one run, each in ``output/<report>``.

    The long result is computed once -- one aggregate pass over the class
    lines, reused by every per-key report -- and stored in the shared
    folder; the twenty writes then only read that small table.
    """
    for name in REPORT_FORMATS:
        if path_exists(spark, os.path.join(output, name)):
            raise SystemExit(f"output {os.path.join(output, name)} exists; refusing to overwrite")
    long = materialize(
        suite.all_schedule_reports(jobs.class_rows(spark, source), jobs.exam_rows(spark, source, numbered=False)),
        "all-reports",
        partition_by=["report"],
    )
    for name, fmt in REPORT_FORMATS.items():
        rows = long.where(long["report"] == name)
        dimension = [k for k in fmt.keys if k != "semester"]
        renamed = rows.withColumnRenamed("value", fmt.value)
        if dimension:
            renamed = renamed.withColumnRenamed("dimension", dimension[0])
        if fmt.value.startswith("n_") or fmt.value == "enrollment":
            renamed = renamed.withColumn(fmt.value, renamed[fmt.value].cast("bigint"))
        write_report(renamed, os.path.join(output, name), fmt)


# Jobs whose result is several reports in one long frame: each report is
# written to its own folder of the output table.
LONG_RESULTS = {"all_schedule_reports", "stored_class_reports", "stored_exam_reports"}


def run_table(spark: SparkSession, name: str, source: str, output: str) -> None:
    """Any job's result written as a Parquet table."""
    job = getattr(jobs, name, None)
    if job is None or name.startswith("_") or name in ("class_rows", "exam_rows"):
        raise SystemExit(f"unknown job {name!r}")
    partition_by = ["report"] if name in LONG_RESULTS else None
    write_table(job(spark, source), output, partition_by=partition_by)


def job_catalog() -> dict[str, str]:
    """Every job of ``slotscope.jobs`` with the first line of its docstring."""
    catalog = {}
    for name, job in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(job) or name in ("class_rows", "exam_rows"):
            continue
        if list(inspect.signature(job).parameters) == ["spark", "folder"]:
            doc = (job.__doc__ or "").strip()
            catalog[name] = doc.splitlines()[0] if doc else ""
    return dict(sorted(catalog.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="slotscope", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="every job and what it computes")
    rep = sub.add_parser("report", help="one report as key<TAB>value lines")
    rep.add_argument("name")
    rep.add_argument("source")
    rep.add_argument("output")
    every = sub.add_parser("all", help="all twenty reports, one folder each")
    every.add_argument("source")
    every.add_argument("output")
    ing = sub.add_parser("ingest", help="typed rows of class or exam lines as a table")
    ing.add_argument("schedule", choices=["classes", "exams"])
    ing.add_argument("source")
    ing.add_argument("output")
    rej = sub.add_parser("rejects", help="quarantine table of unusable lines")
    rej.add_argument("schedule", choices=["classes", "exams"])
    rej.add_argument("source")
    rej.add_argument("output")
    mrg = sub.add_parser("merge", help="upsert class deliveries into a schedule store")
    mrg.add_argument("source")
    mrg.add_argument("store")
    rnk = sub.add_parser("rank-saved", help="top ten of every saved report, one file each")
    rnk.add_argument("source")
    rnk.add_argument("output")
    tbl = sub.add_parser("table", help="any job's result as a Parquet table")
    tbl.add_argument("name")
    tbl.add_argument("source")
    tbl.add_argument("output")
    stm = sub.add_parser("stream", help="keep a report (or the typed table) current as line files land")
    stm.add_argument(
        "name", choices=sorted(running.RUNNING_REPORTS) + ["daily_arrivals", "ingest", "ingest-exams"]
    )
    stm.add_argument("landing")
    stm.add_argument("output")
    stm.add_argument("checkpoint")
    stm.add_argument("--once", action="store_true", help="process what has landed, then stop")
    stm.add_argument("--interval", default="1 minute", help="trigger interval when running continuously")
    stm.add_argument("--exam-landing", default=None, help="exam line files, for daily_arrivals")
    parser.add_argument("--master", default=None, help="Spark master for local runs")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, purpose in job_catalog().items():
            print(f"{name:40s} {purpose}")
        return 0

    spark = build_session("slotscope", master=args.master)
    if args.command == "report":
        run_report(spark, args.name, args.source, args.output)
    elif args.command == "all":
        run_all(spark, args.source, args.output)
    elif args.command == "ingest":
        reader = jobs.class_rows if args.schedule == "classes" else jobs.exam_rows
        rows = reader(spark, args.source)
        write_table(rows, args.output)
    elif args.command == "rejects":
        if args.schedule == "classes":
            rejects = quality.class_line_rejects(read_lines(spark, args.source, CLASS_TABLE))
        else:
            rejects = quality.exam_line_rejects(read_lines(spark, args.source, EXAM_TABLE))
        write_table(rejects, args.output)
    elif args.command == "merge":
        merge_deliveries(spark, args.store, read_lines(spark, args.source, CLASS_TABLE))
    elif args.command == "table":
        run_table(spark, args.name, args.source, args.output)
    elif args.command == "stream":
        interval = None if args.once else args.interval
        if args.name == "daily_arrivals":
            if not args.exam_landing:
                raise SystemExit("daily_arrivals needs --exam-landing")
            query = running.start_daily_arrivals(
                spark, args.landing, args.exam_landing, args.output, args.checkpoint,
                available_now=args.once, interval=interval,
            )
        elif args.name in ("ingest", "ingest-exams"):
            start = running.start_class_ingest if args.name == "ingest" else running.start_exam_ingest
            query = start(
                running.line_stream(spark, args.landing), args.output, args.checkpoint,
                available_now=args.once, interval=interval,
            )
        else:
            query = running.start_running_report(
                spark, args.name, args.landing, args.output, args.checkpoint,
                available_now=args.once, interval=interval,
            )
        query.awaitTermination()
    elif args.command == "rank-saved":
        ranked = saved_reports.rank_saved_report(read_table(spark, args.source, "saved_reports"))
        saved_reports.write_rankings(ranked, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
