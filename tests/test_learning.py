"""Learning jobs beat trivial baselines on held-out terms and separate
buildings that are used differently."""

from __future__ import annotations

import datetime

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from slotscope import jobs
from slotscope.plans.learning import (
    building_usage_clusters,
    enrollment_forecast,
    full_section_classifier,
    section_features,
    weekly_profiles,
)
from slotscope.sources.ingest import parse_class_lines
from slotscope.sources.schemas import DELIVERED_LINES
from slotscope.sources.tables import read_table


@pytest.fixture(scope="module")
def census(spark, small_dir):
    """Sections of all terms with the latest term's enrollment hidden, and what
    was hidden.  No term of this table repeats another one's sections."""
    sections = read_table(spark, small_dir, "census_sections")
    latest = F.trim("semester") == "Fall 2026"
    hidden = sections.withColumn("enrolled", F.when(~latest, F.col("enrolled")))
    known = sections.where(latest & (F.col("enrolled") >= 0) & (F.col("capacity") > 0))
    return hidden, known.select("row_id", F.col("enrolled").alias("truth"), F.col("capacity").alias("seats"))


def test_forecast_beats_the_average_fill(census):
    hidden, truth = census
    average = section_features(hidden).where("enrolled is not null and capacity is not null").agg(
        F.sum("enrolled") / F.sum("capacity")
    ).first()[0]
    error = lambda guess: F.sqrt(F.avg((guess - F.col("truth")) ** 2))
    forecast = enrollment_forecast(hidden)
    assert forecast.where("predicted_enrolled is null or predicted_enrolled < 0").count() == 0
    model, baseline = forecast.join(truth, "row_id").select(
        error(F.col("predicted_enrolled")), error(F.col("seats") * average)
    ).first()
    assert model < 0.9 * baseline


def test_classifier_ranks_better_than_room_size(census):
    hidden, truth = census
    scored = full_section_classifier(hidden).join(truth, "row_id").select(
        "probability_full", (-F.col("seats")).cast("double").alias("small"), (F.col("truth") >= F.col("seats")).cast("double").alias("label")
    ).cache()
    auc = lambda column: BinaryClassificationEvaluator(rawPredictionCol=column).evaluate(scored)
    assert auc("probability_full") > auc("small") + 0.05


def test_every_latest_section_is_scored(spark, small_dir):
    """Also those without an enrollment or a usable capacity."""
    sections = read_table(spark, small_dir, "class_sections").limit(3000).cache()
    # Made-up sections of a coming term.
    coming = [
        (-1, 11, "Fall 2030", "GEN", "Knot 1", "MWF", "9:00AM - 9:59AM", "New", None, 30),
        (-2, 11, "Fall 2030", "GEN", "Knot 1", "TR", "9:00AM - 9:59AM", "New", 5, None),
        (-3, 11, "Fall 2030", None, "Knot 2", "TR", "TBA", "New", -1, 0),
    ]
    both = sections.unionByName(spark.createDataFrame(coming, sections.schema))
    for result, score in ((enrollment_forecast(both), "predicted_enrolled"), (full_section_classifier(both), "probability_full")):
        rows = {r["row_id"]: r[score] for r in result.collect()}
        assert sorted(rows) == [-3, -2, -1]
        assert all(value is not None and value >= 0 for value in rows.values())


def test_profiles_count_every_slot_and_no_placeholders(spark):
    # Made-up timetable.
    rows = [("Ash 1", "MW", "TBA"), ("Ash 2", "F", "9:00AM - 9:59AM"), ("Online", "M", "TBA"), ("Arr", "M", "TBA"), (" x", "M", "TBA")]
    classes = spark.createDataFrame([(*r, 11) for r in rows], "location string, days string, time_slot string, n_fields int")
    profiles = {r["building"]: r["n_meetings"] for r in weekly_profiles(classes).collect()}
    assert profiles == {"Ash": 3}


def test_clusters_separate_morning_and_evening_buildings(spark):
    # Made-up timetable: two buildings used on weekday mornings, two on
    # weekend evenings.
    lines = []
    for building, days, slot, n in [
        ("Ash", "MWF", "8:00AM - 8:59AM", 5),
        ("Elm", "MWF", "8:00AM - 8:59AM", 4),
        ("Elm", "MWF", "9:00AM - 9:59AM", 1),
        ("Oak", "SU", "8:00PM - 8:59PM", 5),
        ("Yew", "SU", "8:00PM - 8:59PM", 4),
        ("Yew", "S", "9:00PM - 9:59PM", 1),
    ]:
        for i in range(n):
            lines.append(f"{i},x,x,Fall 2020,GEN,{building} {100 + i},{days},{slot},Course {i},10,20")
    rows = [(n, "f.csv", n, datetime.datetime(2020, 1, 1), v) for n, v in enumerate(lines)]
    classes = parse_class_lines(spark.createDataFrame(rows, DELIVERED_LINES))
    clusters = {r["building"]: r["cluster"] for r in building_usage_clusters(classes, k=2).collect()}
    assert clusters["Ash"] == clusters["Elm"]
    assert clusters["Oak"] == clusters["Yew"]
    assert clusters["Ash"] != clusters["Oak"]


def test_learning_jobs_on_odd_rows(spark, odd_dir):
    forecast = jobs.enrollment_forecast(spark, odd_dir)
    assert forecast.select("semester").distinct().count() <= 1
    assert forecast.where(F.col("predicted_enrolled") < 0).count() == 0
    scored = jobs.full_section_classifier(spark, odd_dir)
    assert scored.where((F.col("probability_full") < 0) | (F.col("probability_full") > 1)).count() == 0
    clusters = jobs.building_usage_clusters(spark, odd_dir)
    assert clusters.count() == clusters.select("building").distinct().count()
    assert clusters.where((F.col("cluster") < 0) | (F.col("cluster") > 3)).count() == 0


def test_without_earlier_terms_nothing_is_predicted(spark, small_dir):
    from slotscope.plans import learning
    from slotscope.sources.tables import read_table

    sections = read_table(spark, small_dir, "census_sections").withColumn("n_fields", F.lit(11))
    one_term = sections.where("semester = 'Fall 2019'")
    for job, column in ((learning.enrollment_forecast, "predicted_enrolled"), (learning.full_section_classifier, "predicted_full")):
        got = job(one_term)
        assert got.count() > 0 and got.where(F.col(column).isNotNull()).count() == 0
        assert job(one_term.limit(0)).count() == 0
        assert got.dtypes == job(sections).dtypes
    assert learning.building_usage_clusters(one_term.limit(0)).count() == 0
