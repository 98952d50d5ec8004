"""Learning jobs over the timetable, with Spark MLlib.

Features come from scheduled sections, as the reports use them, are encoded with ``StringIndexer`` + ``OneHotEncoder``
(unseen values go to a spare slot, so a new building never fails scoring) and
fitted with distributed MLlib estimators: every pass over the data is a Spark
job, and only model coefficients or cluster centres reach the driver.

* ``enrollment_forecast``: linear regression of a section's fill on department,
  building, time slot, day code, capacity and season, trained on the terms
  before the latest one and applied to the latest term's sections.
* ``full_section_classifier``: logistic regression of "enrolled reaches
  capacity" on the same features except season, trained on earlier terms and
  scoring the latest term.
* ``building_usage_clusters``: k-means over each building's weekly profile --
  its share of meetings in every weekday and time-slot cell.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, Normalizer, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotscope.functions.terms import term_number, term_season
from slotscope.functions.text import building_of, strip_control
from slotscope.functions.weekdays import WEEKDAY_NAMES
from slotscope.operators import filters as flt
from slotscope.operators.derive import explode_weekdays, with_building
from slotscope.session import materialize

CATEGORICAL = ["dept", "building", "slot", "day_code"]


def _labels(inputs: list[str], outputs: list[str]) -> SQLTransformer:
    """Pipeline stage adding a labelled copy of each categorical column: MLlib
    names one-hot slots after the values and rejects an empty name, so every
    value gets a ``=`` prefix (null stays null)."""
    exprs = ", ".join(f"concat('=', `{i}`) AS `{o}`" for i, o in zip(inputs, outputs))
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")


def section_features(sections: DataFrame) -> DataFrame:
    """Scheduled sections of a known term as model inputs.  A missing or
    non-positive capacity, or a negative enrollment, becomes null."""
    term = term_number(F.col("semester"))
    return flt.scheduled(sections).select(
        "row_id",
        "semester",
        "dept",
        building_of(F.col("location")).alias("building"),
        strip_control(F.col("time_slot")).alias("slot"),
        strip_control(F.col("days")).alias("day_code"),
        F.when(F.col("capacity") > 0, F.col("capacity")).alias("capacity"),
        F.when(F.col("enrolled") >= 0, F.col("enrolled")).alias("enrolled"),
        term.alias("term"),
        term_season(term).alias("season"),
    ).where(F.col("term").isNotNull())


def _encoder(categorical: list[str]) -> list:
    """Stages that turn the categorical columns and the capacity into
    ``features``; ``seats`` is the capacity, or the average one if unknown."""
    labelled = [f"{c}_label" for c in categorical]
    indexed = [f"{c}_ix" for c in categorical]
    onehot = [f"{c}_oh" for c in categorical]
    return [
        _labels(categorical, labelled),
        StringIndexer(inputCols=labelled, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="keep"),
        Imputer(inputCols=["capacity"], outputCols=["seats"]),
        VectorAssembler(inputCols=[*onehot, "seats"], outputCol="features"),
    ]


def _split_latest(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of terms before the latest one, and rows of the latest term.  The
    latest term comes from a one-row aggregate (a scalar subquery)."""
    latest = features.select(F.max("term")).scalar()
    return features.where(F.col("term") < latest), features.where(F.col("term") == latest)


SCORED_COLUMNS = ["row_id", "semester", "dept", "building", "slot", "day_code", "capacity"]


def enrollment_forecast(sections: DataFrame) -> DataFrame:
    """Predicted enrollment of every scheduled section of the latest term.

    The model learns how full sections get (students per seat) from all earlier
    terms' sections with known numbers, and weighs large rooms more, as an error
    there costs more students.  A section without a capacity is taken to have
    the average one.  ``enrolled`` is the recorded value, null where there is none.
    Without an earlier section to learn from, predictions are null.
    """
    past, latest = _split_latest(section_features(sections))
    known = past.where(F.col("capacity").isNotNull() & F.col("enrolled").isNotNull()).withColumn(
        "fill", F.col("enrolled") / F.col("capacity")
    )
    if known.isEmpty():
        return latest.select(*SCORED_COLUMNS, "enrolled", F.lit(None).cast("double").alias("predicted_enrolled"))
    model = Pipeline(
        stages=_encoder(CATEGORICAL + ["season"])
        + [LinearRegression(featuresCol="features", labelCol="fill", weightCol="capacity", regParam=0.001)]
    ).fit(known)
    predicted = F.greatest(F.col("prediction"), F.lit(0.0)) * F.col("seats")
    return model.transform(latest).select(*SCORED_COLUMNS, "enrolled", predicted.alias("predicted_enrolled"))


def full_section_classifier(sections: DataFrame) -> DataFrame:
    """Probability that each scheduled section of the latest term fills to
    capacity, from a logistic model trained on earlier terms' sections with
    known numbers.  ``is_full`` is the record, null where a number is missing.
    Without an earlier section to learn from, predictions are null."""
    features = section_features(sections).withColumn("is_full", F.col("enrolled") >= F.col("capacity"))
    past, latest = _split_latest(features)
    known = past.where(F.col("is_full").isNotNull()).withColumn("label", F.col("is_full").cast("double"))
    if known.isEmpty():
        unknown = [F.lit(None).cast("double").alias("probability_full"), F.lit(None).cast("boolean").alias("predicted_full")]
        return latest.select(*SCORED_COLUMNS, "is_full", *unknown)
    model = Pipeline(
        stages=_encoder(CATEGORICAL) + [LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001)]
    ).fit(known)
    return model.transform(latest).select(
        *SCORED_COLUMNS,
        "is_full",
        vector_to_array("probability")[1].alias("probability_full"),
        (F.col("prediction") == 1.0).alias("predicted_full"),
    )


# Locations that are no building, in lower case.
NO_BUILDING = ["", "online", "arr", "tba"]
OTHER_SLOT = "Other"


def _slot_labels() -> list[str]:
    """The sixteen canonical time slots: before 8 AM, the hours 8 AM to
    9 PM, and 10 PM and later."""
    labels = ["Before 8:00AM"]
    for hour in range(8, 22):
        shown = hour if hour <= 12 else hour - 12
        half = "AM" if hour < 12 else "PM"
        labels.append(f"{shown}:00{half} - {shown}:59{half}")
    labels.append("10:00PM and Later")
    return labels


def weekly_profiles(classes: DataFrame) -> DataFrame:
    """Per building, meetings in each (weekday, time slot) cell, one column per
    cell; time slots outside the usual sixteen share one cell per weekday.  The
    pivot values are fixed, so no extra job lists them first."""
    rows = flt.max_fields(flt.scheduled(classes)).select("location", "days", "time_slot")
    buildings = with_building(rows).where(~F.lower("building").isin(NO_BUILDING))
    slot = strip_control(F.col("time_slot"))
    known_slot = F.when(slot.isin(_slot_labels()), slot).otherwise(OTHER_SLOT)
    meetings = explode_weekdays(buildings).withColumn("cell", F.concat_ws("|", F.col("weekday"), known_slot))
    cells = [f"{day}|{slot}" for day in WEEKDAY_NAMES.values() for slot in [*_slot_labels(), OTHER_SLOT]]
    profile = meetings.groupBy("building").pivot("cell", cells).count().na.fill(0)
    return profile.withColumn("n_meetings", sum(F.col(f"`{c}`") for c in cells)).where(
        F.col("n_meetings") > 0
    )


def building_usage_clusters(classes: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster buildings by the shares of their meetings per weekday and time
    slot (k-means on L1-normalized profiles).  Buildings used alike share a
    cluster; ``n_meetings`` is the building's total weekly meetings.  No meetings
    give no clusters."""
    # One row per building: stored once so k-means iterations read it
    # instead of replaying the scan, parse and pivot.
    profile = weekly_profiles(classes)
    cells = [c for c in profile.columns if "|" in c]
    assembled = materialize(_assemble(profile, cells), "weekly-profiles")
    shares = Normalizer(inputCol="counts", outputCol="features", p=1.0).transform(assembled)
    n_buildings = shares.count()
    if not n_buildings:
        return shares.select("building", F.lit(0).alias("cluster"), "n_meetings")
    model = KMeans(k=max(1, min(k, n_buildings)), seed=seed, featuresCol="features").fit(shares)
    return model.transform(shares).select(
        "building", F.col("prediction").cast("int").alias("cluster"), "n_meetings"
    )


def _assemble(profile: DataFrame, cells: list[str]) -> DataFrame:
    """Profile cells as one ``counts`` vector (cell names hold ``|`` and
    spaces, so they are renamed first)."""
    renamed = profile.select(
        "building",
        "n_meetings",
        *[F.col(f"`{c}`").cast("double").alias(f"c{i}") for i, c in enumerate(cells)],
    )
    assembler = VectorAssembler(inputCols=[f"c{i}" for i in range(len(cells))], outputCol="counts")
    return assembler.transform(renamed)
