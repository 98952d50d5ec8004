"""Document quality by co-training two views.

One classifier sees only the text's content (letters, symbols, capitals,
repeated words), the other only the page's metadata (length, language, source
and line layout).  Over a few rounds each labels the unlabelled documents it is
sure of for the other, which then trains on them as well.  At the end both
views are calibrated and combined on a quarter of the labelled documents, which
neither was trained on, and the combination scores every document.

Of the labelled documents a bounded sample is used, picked by a hash of the id;
all unlabelled ones take part.  Features are extracted once and stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotscope.llm.wordhash import text_chunks, word_hashes
from slotscope.session import materialize

LABELLED_ROWS = 10_000
CALIBRATION_PART = 4  # one in so many labelled documents is kept for calibration
ROUNDS = 2
CONFIDENT = 0.95
SOURCE_BUCKETS = 16

_CLASSES = 8  # letters, capitals, digits, blanks, sentence marks, other marks, line ends, non-ASCII


def _byte_classes() -> np.ndarray:
    classes = np.full(256, 5, np.int64)
    classes[128:] = 7
    for chars, kind in ((b"abcdefghijklmnopqrstuvwxyz", 0), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 1), (b"0123456789", 2), (b" \t", 3), (b".,;:'?-()\"", 4), (b"\n\r", 6)):
        classes[list(chars)] = kind
    return classes


_BYTE_CLASS = _byte_classes()
CONTENT = ["letters", "capitals", "digits", "blanks", "sentence_marks", "other_marks", "distinct_words", "commonest_word", "echoed_words"]
LAYOUT = ["log_bytes", "log_lines", "log_line_bytes"]


def _text_features(texts: pa.Array) -> np.ndarray:
    rows = []
    for _, data, offsets in text_chunks(texts):
        words, at = word_hashes(data, offsets)
        for k in range(len(offsets) - 1):
            size = int(offsets[k + 1] - offsets[k])
            counts = np.bincount(_BYTE_CLASS[data[offsets[k] : offsets[k + 1]]], minlength=_CLASSES)
            own = words[at[k] : at[k + 1]]
            times = np.unique(own, return_counts=True)[1]
            n = max(len(own), 1)
            # Few words say little about repetition.
            repeated = (
                len(times) / n * min(1, n / 100),
                times.max(initial=0) / n * min(1, n / 20),
                (own[1:] == own[:-1]).sum() / n,
            )
            lines = int(counts[6]) + 1
            rows.append([*(counts[:6] / max(size, 1)), *repeated, np.log1p(size), np.log(lines), np.log1p(size / lines)])
    return np.array(rows, np.float64).reshape(-1, len(CONTENT) + len(LAYOUT))


def _feature_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            features = _text_features(batch.column(batch.num_columns - 1))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(features.ravel()), features.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], names=["id", "lang", "source", "features"])


def _one_hot(column: Column, buckets: int) -> Column:
    bucket = F.pmod(F.xxhash64(column), F.lit(buckets))
    return F.transform(F.sequence(F.lit(0), F.lit(buckets - 1)), lambda b: (bucket == b).cast("double"))


def document_features(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id``, and the vectors ``content`` and ``metadata`` of every document."""
    text = lambda name: (F.col(name) if name in docs.columns else F.lit(None)).cast("string").alias(name)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), text("lang"), text("source"), F.col(text_column).alias("text"))
    measured = rows.mapInArrow(_feature_task, "id long, lang string, source string, features array<double>")
    metadata = F.concat(
        F.slice("features", len(CONTENT) + 1, len(LAYOUT)), _one_hot(F.col("lang"), 8), _one_hot(F.col("source"), SOURCE_BUCKETS)
    )
    return measured.select(
        "id", array_to_vector(F.slice("features", 1, len(CONTENT))).alias("content"), array_to_vector(metadata).alias("metadata")
    )


def _fitted(rows: DataFrame, view: str) -> LogisticRegressionModel:
    return LogisticRegression(
        featuresCol=view, labelCol="label", regParam=1e-3, maxIter=40, probabilityCol=f"{view}_p", rawPredictionCol=f"{view}_raw", predictionCol=f"{view}_label"
    ).fit(rows)


def _scored(rows: DataFrame, models: dict[str, LogisticRegressionModel]) -> DataFrame:
    for view, model in models.items():
        rows = model.transform(rows).withColumn(f"{view}_good", vector_to_array(f"{view}_p")[1])
    return rows


def _logit(p: str) -> Column:
    bounded = F.least(F.greatest(F.col(p), F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(bounded / (1 - bounded))


def quality_scores(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, content_score, metadata_score, score`` for every document.

    Scores are probabilities of good quality.  ``labels`` has the id column and
    ``quality`` (0 or 1); ids labelled differently count both ways.  Null texts
    are scored as empty ones, and rows that repeat an id are scored each.
    Unless both classes are labelled, nothing can be learned and every score
    is 0.5.
    """
    known = labels.select(F.col(id_column).cast("long").alias("id"), F.col("quality").cast("double").alias("label")).where(
        "label is not null and id is not null"
    )
    sample = known.distinct().orderBy(F.xxhash64("id"), "id").limit(LABELLED_ROWS)
    marks = known.select("id", F.lit(True).alias("known")).distinct()
    features = materialize(document_features(docs, id_column, text_column).join(marks, "id", "left"), "quality-features")
    labelled = materialize(features.where("known").join(F.broadcast(sample), "id"), "quality-sample")
    if labelled.select("label").distinct().count() < 2:
        half = F.lit(0.5)
        return docs.select(F.col(id_column).alias("doc_id"), half.alias("content_score"), half.alias("metadata_score"), half.alias("score"))

    kept = F.pmod(F.xxhash64(F.lit("calibration"), "id"), F.lit(CALIBRATION_PART)) == 0
    training, calibrating = labelled.where(~kept), labelled.where(kept)
    if any(part.select("label").distinct().count() < 2 for part in (training, calibrating)):
        training = calibrating = labelled  # too few labels to keep some apart
    views = ("content", "metadata")
    models = {view: _fitted(training, view) for view in views}
    for _ in range(ROUNDS):
        guessed = _scored(features.where("known is null"), models)
        taught = {}
        for learner, teacher in (views, views[::-1]):
            sure = guessed.where((F.col(f"{teacher}_good") >= CONFIDENT) | (F.col(f"{teacher}_good") <= 1 - CONFIDENT))
            lesson = sure.select(*views, F.round(f"{teacher}_good").alias("label"))
            taught[learner] = _fitted(training.select(*views, "label").unionByName(lesson), learner)
        models = taught

    def combined(rows: DataFrame) -> DataFrame:
        return rows.withColumn("views", array_to_vector(F.array(_logit("content_good"), _logit("metadata_good"))))

    calibration = _fitted(combined(_scored(calibrating, models)), "views")
    scored = _scored(combined(_scored(features, models)), {"views": calibration})
    return scored.select(
        F.col("id").alias("doc_id"), F.col("content_good").alias("content_score"), F.col("metadata_good").alias("metadata_score"), F.col("views_good").alias("score")
    )
