"""Rankings keep one row per distinct value, whatever the semester."""

from __future__ import annotations

from pyspark.sql import functions as F

from slotscope.plans.report_suite import class_reports_long
from slotscope.plans.saved_reports import write_rankings
from slotscope.plans.typed_sections import approx_distinct_courses_per_department
from slotscope.sources.ingest import typed_sections_as_classes


def _sections(spark, rows):
    # Sections made up for the tests.
    columns = "row_id long, semester string, course string, enrolled int"
    fixed = {"n_fields": 11, "dept": "GEN", "location": "Hall 1", "days": "MWF", "time_slot": "9:00AM - 9:59AM", "capacity": 50}
    return spark.createDataFrame(rows, columns).withColumns({k: F.lit(v) for k, v in fixed.items()})


def test_equal_enrollment_in_two_semesters_takes_one_place(spark):
    rows = [(i, f"Fall {2010 + i % 2}", f"c{i}", 100 - i // 2) for i in range(30)]
    ranked = class_reports_long(typed_sections_as_classes(_sections(spark, rows))).where("report = 'top_course_enrollment'")
    values = sorted((r[-1] for r in ranked.collect()), reverse=True)
    assert values == [100 - i for i in range(10)]


def test_small_departments_are_counted_exactly(spark):
    rows = [(i, f"Fall {2000 + i // 9}", f"title {i}", 10) for i in range(9 * 50)]
    counted = approx_distinct_courses_per_department(_sections(spark, rows)).collect()
    assert len(counted) == 50 and all(r["n_courses_est"] == 9 for r in counted)


def test_an_empty_title_is_a_title(spark):
    rows = [(i, "Fall 2020", title, 10) for i, title in enumerate(["", "A", "B", "B", None])]
    assert approx_distinct_courses_per_department(_sections(spark, rows)).first()["n_courses_est"] == 3


def test_rankings_are_written_in_each_reports_format(spark, tmp_path):
    ranked = spark.createDataFrame(
        [("section_enrollment", 1, "Fall 2019", "Art", 663.0), ("building_utilization", 1, "Fall 2019", "Hall", 5.0)],
        "report string, rank int, semester string, dimension string, score double",
    )
    write_rankings(ranked, f"{tmp_path}/out")
    lines = {r["value"] for r in spark.read.text(f"{tmp_path}/out").select("value").collect()}
    assert lines == {"Fall 2019_Art;663", "Fall 2019_Hall\t5.0"}
