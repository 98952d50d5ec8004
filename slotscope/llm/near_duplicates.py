"""Near-duplicate groups of documents by min-max hashing.

Two documents are linked when the Jaccard similarity of their word-shingle
sets reaches a threshold; a group is a connected component of these links.

1. One pass over the texts gives each document a signature.  Under every
   random permutation both the smallest and the largest shingle are kept, so
   a signature costs half the hash evaluations of plain MinHash.  The values
   are banded; 40 bands of 5 values miss a pair at similarity 0.8 with a
   probability of about one in ten million.
2. Documents with the same shingle set form a class, represented by its
   smallest id; only representatives go on.
3. In every band bucket each member is paired with one member, the bucket's
   hub, which changes from band to band.  So a group of any size costs
   linear work.  Verified pairs are merged into components.  A few such
   rounds, with new hubs for buckets that still hold several components,
   bring large groups together.
4. Buckets that remain open are compared pair by pair, across components,
   so that no link is lost.

Before that, pairs are ruled out by set size and by an odd sketch (Mitzenmacher,
Pagh and Pham, 2014): a bitmap in which every shingle flips one bit.  Two
sketches never differ in more bits than the sets differ in shingles, so no
similar pair is ruled out.  What remains is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotscope.llm.wordhash import mix, shingle_hashes, text_chunks, word_hashes
from slotscope.operators.components import component_labels
from slotscope.session import materialize

BANDS = 40
ROWS_PER_BAND = 5
PERMUTATIONS = BANDS * ROWS_PER_BAND // 2
SKETCH_BITS = 1024
HUB_ROUNDS = 2
_SLICE = 4096  # shingles permuted at once

SIGNATURE_SCHEMA = (
    "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>"
)


def _distinct_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    for _, data, offsets in text_chunks(texts):
        shingles, at = shingle_hashes(*word_hashes(data, offsets), width)
        for k in range(len(at) - 1):
            yield np.unique(shingles[at[k] : at[k + 1]])


class _MinMaxHasher:
    """Signatures from the smallest and largest value under each permutation."""

    def __init__(self) -> None:
        seeds = mix(np.arange(1, 2 * PERMUTATIONS + 1, dtype=np.uint64))
        self.factor = (seeds[:PERMUTATIONS] | np.uint64(1)).astype(np.uint32)[:, None]
        self.shift = seeds[PERMUTATIONS:].astype(np.uint32)[:, None]
        self.band_salt = mix(np.arange(1, BANDS + 1, dtype=np.uint64) << np.uint64(32))

    def values(self, shingles: np.ndarray) -> np.ndarray:
        keys = (shingles >> np.uint64(32)).astype(np.uint32)
        low = np.full(PERMUTATIONS, 0xFFFFFFFF, np.uint32)
        high = np.zeros(PERMUTATIONS, np.uint32)
        for start in range(0, len(keys), _SLICE):
            permuted = self.factor * keys[start : start + _SLICE] + self.shift
            np.minimum(low, permuted.min(axis=1), out=low)
            np.maximum(high, permuted.max(axis=1), out=high)
        return np.stack([low, high], axis=1).ravel()

    def bands(self, values: np.ndarray) -> np.ndarray:
        """Band keys of many signatures at once (one row each)."""
        parts = values.reshape(len(values), BANDS, ROWS_PER_BAND).astype(np.uint64)
        keys = np.broadcast_to(self.band_salt, parts.shape[:2])
        for k in range(ROWS_PER_BAND):
            keys = mix(keys ^ parts[:, :, k])
        return keys.view(np.int64)


def _odd_sketch(shingles: np.ndarray) -> np.ndarray:
    flips = np.bincount((shingles % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def _fixed_lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()))


def _signature_task(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _MinMaxHasher()
        for batch in batches:
            sizes, first, second, values, sketches = [], [], [], [], []
            for shingles in _distinct_sets(batch.column(1), width):
                sizes.append(len(shingles))
                first.append(mix(shingles).sum(dtype=np.uint64))
                second.append(mix(~shingles).sum(dtype=np.uint64))
                values.append(hasher.values(shingles))
                sketches.append(_odd_sketch(shingles))
            if not sizes:
                continue
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.array(sizes, np.int64)),
                    pa.array(np.array(first, np.uint64).view(np.int64)),
                    pa.array(np.array(second, np.uint64).view(np.int64)),
                    _fixed_lists(hasher.bands(np.stack(values))),
                    _fixed_lists(np.stack(sketches)),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"],
            )

    return run


def _set_task(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in _distinct_sets(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["id", "shingles"])

    return run


def _verify_task(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                a = np.frombuffer(left.as_buffer(), np.uint64)
                b = np.frombuffer(right.as_buffer(), np.uint64)
                if len(a) > len(b):
                    a, b = b, a
                at = np.searchsorted(b, a)
                common = int((b[np.minimum(at, len(b) - 1)] == a).sum())
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def _may_be_similar(percent: int) -> Column:
    """Whether sizes and sketches of rows ``l`` and ``r`` allow the similarity.

    Sets of a and b shingles that reach similarity s differ in at most
    (1 - s) / (1 + s) * (a + b) shingles.
    """
    differing = reduce(
        lambda x, y: x + y,
        (F.bit_count(F.col(f"l.k{i}").bitwiseXOR(F.col(f"r.k{i}"))) for i in range(SKETCH_BITS // 64)),
    )
    left, right = F.col("l.n_shingles"), F.col("r.n_shingles")
    return (F.least(left, right) * 100 >= F.greatest(left, right) * percent) & (
        differing * (100 + percent) <= (left + right) * (100 - percent)
    )


def _ordered(left: str, right: str) -> list:
    return [F.least(left, right).alias("u"), F.greatest(left, right).alias("v")]


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id that can be reached over links of at
    least ``percent`` per cent Jaccard similarity; ``kept`` marks the document
    with that id.  A text shorter than a shingle counts as one shingle.
    Documents without words, and rows without an id, are linked with nothing
    and kept.  Rows that repeat an id count as one document.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    signed = materialize(texts.mapInArrow(_signature_task(shingle_words), SIGNATURE_SCHEMA), "signatures")
    linkable = signed.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = materialize(linkable.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("class_id")), "classes")
    members = linkable.join(classes, F.col("doc_id") == F.col("class_id"), "left_semi")
    sketches = members.select(
        F.col("doc_id").alias("id"), "n_shingles", *[F.col("sketch")[i].alias(f"k{i}") for i in range(SKETCH_BITS // 64)]
    )
    banded = members.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("id"))

    groups = None
    for turn in range(HUB_ROUNDS + 1):
        open_rows = _open_buckets(banded, groups)
        pairs = _hub_pairs(open_rows, turn) if turn < HUB_ROUNDS else _group_pairs(open_rows, sketches, percent)
        if turn < HUB_ROUNDS:
            pairs = (
                pairs.join(sketches.alias("l"), F.col("u") == F.col("l.id"))
                .join(sketches.alias("r"), F.col("v") == F.col("r.id"))
                .where(_may_be_similar(percent))
                .select("u", "v")
            )
        links = _verified(texts, materialize(pairs, "pairs"), shingle_words, percent)
        groups = materialize(_merged(groups, links), "groups")
    named_classes = classes.join(groups, F.col("class_id") == F.col("node"), "left").select(
        "set_a", "set_b", F.coalesce("label", "class_id").alias("component")
    )
    return (
        signed.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(named_classes, ["set_a", "set_b"], "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("n_shingles") > 0, F.least("component", "doc_id"))
            .otherwise(F.col("doc_id"))
            .alias("component_id"),
        )
        .withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id")))
    )


def _open_buckets(banded: DataFrame, groups: DataFrame | None) -> DataFrame:
    """``bucket, id, label`` of the buckets whose members are not all in one group."""
    if groups is None:
        labelled = banded.withColumn("label", F.col("id"))
    else:
        labelled = banded.join(groups, F.col("id") == F.col("node"), "left").select(
            "bucket", "id", F.coalesce("label", "id").alias("label")
        )
    several = labelled.groupBy("bucket").agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a < b")
    return materialize(labelled.join(several.select("bucket"), "bucket", "left_semi"), "open-buckets")


def _hub_pairs(open_rows: DataFrame, turn: int) -> DataFrame:
    """Every member with its bucket's hub, unless they are in one group already."""
    order = F.xxhash64("bucket", "id", F.lit(turn))
    hubs = open_rows.groupBy("bucket").agg(
        F.min_by("id", order).alias("hub"), F.min_by("label", order).alias("hub_label")
    )
    return open_rows.join(hubs, "bucket").where("label <> hub_label").select(*_ordered("id", "hub")).distinct()


def _group_pairs(open_rows: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """All likely pairs of bucket members from different groups."""
    rows = materialize(open_rows.join(sketches, "id"), "open-sketches")
    return (
        rows.alias("l")
        .join(rows.alias("r"), F.col("l.bucket") == F.col("r.bucket"))
        .where((F.col("l.label") < F.col("r.label")) & _may_be_similar(percent))
        .select(*_ordered("l.id", "r.id"))
        .distinct()
    )


def _merged(groups: DataFrame | None, links: DataFrame) -> DataFrame:
    """``node, label`` after adding links to earlier groups."""
    if groups is None:
        return component_labels(links)
    of = lambda end: groups.select(F.col("node").alias(end), F.col("label").alias(f"{end}_label"))
    joined = component_labels(
        links.join(of("u"), "u", "left")
        .join(of("v"), "v", "left")
        .select(F.coalesce("u_label", "u").alias("u"), F.coalesce("v_label", "v").alias("v"))
    ).select(F.col("node").alias("old"), F.col("label").alias("new"))
    nodes = groups.unionByName(
        links.select(F.explode(F.array("u", "v")).alias("node"))
        .distinct()
        .join(groups, "node", "left_anti")
        .withColumn("label", F.col("node"))
    )
    return nodes.join(joined, F.col("label") == F.col("old"), "left").select(
        "node", F.coalesce("new", "label").alias("label")
    )


def _verified(texts: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough, stored."""
    ids = pairs.select(F.explode(F.array("u", "v")).alias("doc_id")).distinct()
    sets = materialize(
        texts.join(ids, "doc_id", "left_semi").select("doc_id", "text").mapInArrow(_set_task(width), "id long, shingles binary"),
        "shingle-sets",
    )
    rows = (
        pairs.join(sets.select(F.col("id").alias("u"), F.col("shingles").alias("su")), "u")
        .join(sets.select(F.col("id").alias("v"), F.col("shingles").alias("sv")), "v")
        .select("u", "v", "su", "sv")
    )
    return materialize(rows.mapInArrow(_verify_task(percent), "u long, v long"), "links")
