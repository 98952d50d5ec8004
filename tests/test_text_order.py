"""Reports over text files keep the first section in file order."""

from __future__ import annotations

import pytest

from slotscope import jobs


def test_first_file_gives_the_first_section(spark, tmp_path):
    # Made-up lines: a small first file and a much larger second one.
    line = "{},x,x,Fall 2020,GEN,Knot 1,MWF,9:00AM - 9:59AM,Logic,{},40"
    (tmp_path / "a.csv").write_text(line.format(0, 90) + "\n")
    (tmp_path / "b.csv").write_text("".join(line.format(i, 9) + "\n" for i in range(3000)))
    assert [tuple(r) for r in jobs.course_utilization(spark, str(tmp_path)).collect()] == [("Fall 2020", "Logic", 2.0)]


def test_lines_are_numbered_across_pieces_of_a_file(spark, tmp_path):
    from slotscope.sources.tables import read_text_lines

    (tmp_path / "a.csv").write_text("".join(f"first {i}\r\n" for i in range(500)))
    (tmp_path / "b.csv").write_text("".join(f"second {i}\n" for i in range(700)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = read_text_lines(spark, str(tmp_path)).orderBy("line_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r["value"] for r in rows] == [f"first {i}" for i in range(500)] + [f"second {i}" for i in range(700)]
    assert [r["line_no"] for r in rows] == [*range(1, 501), *range(1, 701)]


def test_missing_table_is_an_error(spark, tiny_dir, tmp_path):
    exams = spark.read.parquet(f"{tiny_dir}/exam_lines.parquet")
    exams.write.parquet(str(tmp_path / "exam_lines.parquet"))
    with pytest.raises(FileNotFoundError, match="section_lines"):
        jobs.department_enrollment(spark, str(tmp_path))


@pytest.mark.parametrize("report", ["department_enrollment", "weekday_meetings", "building_sections", "room_occupancy"])
def test_reports_without_an_order_read_text_files_once_and_store_nothing(spark, tmp_path, report):
    line = "{},x,x,Fall 2020,GEN,Knot 1,MWF,9:00AM - 9:59AM,Logic,{},40"  # made up for the test
    (tmp_path / "a.csv").write_text("".join(line.format(i, 9) + "\n" for i in range(30)))
    result = getattr(jobs, report)(spark, str(tmp_path))
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1 and "Relation [value" in plan and "Window" not in plan
    assert result.collect()


def test_imported_files_keep_their_names(spark, tmp_path):
    from slotscope.sources.ingest import import_schedule_folder

    for name in ("2019 fall.csv", "b%20+c.csv"):
        (tmp_path / name).write_text("one\ntwo\n")
    got = import_schedule_folder(spark, str(tmp_path)).orderBy("row_id").collect()
    assert [(r["file"], r["line_no"]) for r in got] == [("2019 fall.csv", 1), ("2019 fall.csv", 2), ("b%20+c.csv", 1), ("b%20+c.csv", 2)]
