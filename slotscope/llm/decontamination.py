"""Finding benchmark items inside documents with SimHash windows.

The similarity of a document and an item is the share of the item's five-word
shingles that the document holds, where a shingle that occurs in several items
weighs less.  For most items, a passage similar enough has an unbroken stretch
of 11 words however it was edited (``cheapest_breakup``).  Such items are cut into
all their windows of 9 words, documents into windows at a stride of 3, so that
one document window lies wholly inside the stretch.  Other items, such as short
ones or those with little text of their own, are found by single shingles: by the
heaviest, of which every similar document holds at least one.

A window's fingerprint has 60 bits, each the majority of its words' hash bits.
Fingerprints within a Hamming distance of 3 agree in at least one of four
blocks of 15 bits, so joining on the blocks finds all of them.  One shared
window makes a candidate, for which the similarity is then computed exactly.

Texts are never shuffled.  A small bitmap tells every task which documents may
be candidates, and of those only the shingles that the benchmark has move on.

Everything is a Spark expression.  Words are summed in packed counters: a long
holds fifteen 4-bit counters, so four longs count all 60 bits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotscope.session import materialize

RADIUS = 3
BLOCK_BITS = 15
SHINGLE_WORDS = 5
WINDOW_WORDS, WINDOW_STRIDE = 9, 3
BROADCAST_SHINGLES = 500_000  # a benchmark with no more is sent to every executor: 100 MB at most
BITMAPS, BITMAP_BITS = 2048, 1 << 15  # candidate ids are marked in so many bitmaps: 8 MB at most
_ONES = 0x0111111111111111  # the lowest bit of fifteen 4-bit counters


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def cheapest_breakup(weights: Column) -> Column:
    """The least weight of shingles to lose so that no 11 words stay in a row.

    ``weights`` are those of a text's shingles in order.  An edit inside the
    text loses at least four shingles in a row (an inserted word), one at an end
    any number.  The state is the least weight lost so far by what came last:
    four or more lost shingles or an end, one to six held ones, one to three
    lost ones.  A seventh held shingle would complete 11 words.
    """
    held = WINDOW_WORDS + WINDOW_STRIDE - 1 - SHINGLE_WORDS
    lost = SHINGLE_WORDS - 2
    start = F.array(F.lit(0.0), *[F.lit(float("inf"))] * (held + lost))

    def step(state: Column, weight: Column) -> Column:
        kept = [state[k] for k in range(held)]
        broken = F.array_min(F.slice(state, 2, held)) + weight
        longer = [state[held + k] + weight for k in range(1, lost)]
        return F.array(F.least(state[0], state[held + lost]) + weight, *kept, broken, *longer)

    return F.array_min(F.aggregate(weights, start, step))


def _fingerprints(words: Column, length: int, stride: int) -> Column:
    """SimHash of every ``length``-word window that begins at a multiple of ``stride``."""
    parts = length // stride
    names = [f"c{i}" for i in range(4)]
    zero = F.struct(*[F.lit(0).cast("long").alias(n) for n in names])

    def counted(sums: Column, word_hash: Column) -> Column:
        return F.struct(
            *[(sums[n] + F.shiftrightunsigned(word_hash, i).bitwiseAND(F.lit(_ONES))).alias(n) for i, n in enumerate(names)]
        )

    def part_sums(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.floor(F.size(hashes) / stride).cast("int") - 1),
            lambda p: F.aggregate(F.slice(hashes, p * stride + 1, stride), zero, counted),
        )

    # A counter above half the window's length carries into its highest bit.
    carry = F.lit((7 - length // 2) * _ONES)

    def majority(total: Column, i: int) -> Column:
        bits = F.shiftrightunsigned((total + carry).bitwiseAND(F.lit(_ONES << 3)), 3)
        return F.shiftleft(bits, i)

    def windows(sums: Column) -> Column:
        def one(first: Column) -> Column:
            total = lambda n: reduce(lambda a, b: a + b, (F.get(sums, first + k)[n] for k in range(parts)))
            return reduce(lambda a, b: a.bitwiseOR(b), (majority(total(n), i) for i, n in enumerate(names)))

        return F.transform(F.sequence(F.lit(0), F.size(sums) - parts), one)

    enough = F.size(words) >= length
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(enough, _bound(hashes, lambda h: _bound(part_sums(h), windows)))


def _block_keys(fingerprint: str, length: int) -> Column:
    """One long per block: its bits, its number and the window length."""
    block = lambda b: F.shiftrightunsigned(F.col(fingerprint), b * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
    return F.explode(F.array(*[block(b) + F.lit(((length << 2) + b) << BLOCK_BITS) for b in range(RADIUS + 1)]))


def _shingles(words: Column) -> Column:
    """Shingle hashes in order; a shorter text is one shingle, an empty one none."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1)))
    return F.when(
        F.size(words) > 0, F.transform(starts, lambda s: F.xxhash64(F.slice(words, s, SHINGLE_WORDS)))
    ).otherwise(F.array().cast("array<long>"))


def _item_windows(items: DataFrame, by_shingle: DataFrame, similarity: float) -> DataFrame:
    """``item_id, words, length, starts``: the windows by which each item is found.

    ``by_shingle`` has ``item_id, shingle, n, weight`` with ``n`` the number of
    times the item has the shingle.
    """
    item = Window.partitionBy("item_id")
    heaviest = item.orderBy(F.desc("weight"), "shingle").rowsBetween(Window.unboundedPreceding, -1)
    may_lack = F.sum("weight").over(item) * (1 - similarity) + 1e-9
    ranked = by_shingle.select(
        "item_id",
        "shingle",
        may_lack.alias("may_lack"),
        (F.coalesce(F.sum("weight").over(heaviest), F.lit(0.0)) <= may_lack).alias("needed"),
        # A repeated shingle is not lost with one of its places.
        F.when(F.col("n") == 1, F.col("weight")).otherwise(0.0).alias("weight"),
    )
    placed = items.select("item_id", "words", F.posexplode(_shingles(F.col("words"))).alias("at", "shingle"))
    texts = placed.join(ranked, ["item_id", "shingle"]).groupBy("item_id", "words").agg(
        F.sort_array(F.collect_list(F.struct("at", "weight", "needed"))).alias("places"), F.first("may_lack").alias("may_lack")
    )
    unbroken = cheapest_breakup(F.transform("places", lambda p: p["weight"])) > F.col("may_lack")
    return texts.select(
        "item_id",
        "words",
        F.when(unbroken, WINDOW_WORDS).otherwise(F.least(F.size("words"), F.lit(SHINGLE_WORDS))).alias("length"),
        F.when(unbroken, F.sequence(F.lit(1), F.size("words") - WINDOW_WORDS + 1))
        .otherwise(F.transform(F.filter("places", lambda p: p["needed"]), lambda p: p["at"] + 1))
        .alias("starts"),
    )


def _marked(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is one of ``candidates``, and by chance some more.

    Ids are hashed to the bits of a few thousand bitmaps, which are sent to
    every executor.  However many candidates there are, the bitmaps do not grow.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(BITMAPS * BITMAP_BITS))
    bitmap, bit = F.floor(place / BITMAP_BITS).alias("bitmap"), place % BITMAP_BITS
    bitmaps = candidates.groupBy(bitmap).agg(F.bitmap_construct_agg(bit).alias("bits"))
    # A byte of the bitmap as a number, and in it the bit of the document.
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.call_function("getbit", byte, (bit % 8).cast("int")) == 1
    return docs.withColumn("bitmap", bitmap).join(F.broadcast(bitmaps), "bitmap").where(is_set).select(*docs.columns)


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    similarity: float = 0.8,
) -> DataFrame:
    """``doc_id, item_id, similarity`` for each item found in a document.

    Words are runs of letters and digits, compared in lower case.  Null or
    empty texts match nothing.  Documents or items that repeat an id count as
    one; the highest similarity is given.  Rows without an id are ignored.
    """
    items = benchmark.select(F.col(item_column).alias("item_id"), _words(item_text_column).alias("words")).where(
        F.col("item_id").isNotNull() & (F.size("words") > 0)
    )
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).where("doc_id is not null")
    by_shingle = items.select("item_id", F.explode(_shingles(F.col("words"))).alias("shingle")).groupBy("item_id", "shingle").agg(
        F.count(F.lit(1)).alias("n")
    )
    weights = by_shingle.groupBy("shingle").agg((1 / F.count(F.lit(1))).alias("weight"))
    by_shingle = materialize(by_shingle.join(weights, "shingle"), "benchmark-shingles")
    is_small = by_shingle.count() <= BROADCAST_SHINGLES
    near = lambda side: F.broadcast(side) if is_small else side
    windows = materialize(_item_windows(items, by_shingle, similarity), "benchmark-windows")

    found = []
    for length in sorted(row["length"] for row in windows.select("length").distinct().collect()):  # 6 rows at most
        stride = WINDOW_STRIDE if length == WINDOW_WORDS else 1
        item_windows = (
            windows.where(F.col("length") == length)
            .select("item_id", "words", F.explode("starts").alias("first"))
            .select(
                "item_id",
                F.explode(_fingerprints(F.slice("words", F.col("first"), length), length, stride)).alias("item_print"),
            )
            .distinct()
            .withColumn("key", _block_keys("item_print", length))
        )
        doc_windows = texts.select(
            "doc_id", F.explode(_fingerprints(_words("text"), length, stride)).alias("print")
        ).withColumn("key", _block_keys("print", length))
        found.append(
            doc_windows.join(near(item_windows), "key")
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .select("doc_id", "item_id")
        )
    if not found:
        return texts.join(items, F.lit(False)).select("doc_id", "item_id", F.lit(0.0).alias("similarity"))
    candidates = materialize(reduce(DataFrame.unionByName, found).distinct(), "benchmark-candidates")

    weighted = by_shingle.groupBy("item_id").agg(
        F.collect_list(F.struct("shingle", "weight")).alias("shingles"), F.sum("weight").alias("total")
    )
    # Rows that repeat an id are told apart by their texts.
    held = (
        _marked(texts, candidates)
        .select("doc_id", F.xxhash64("text").alias("version"), F.explode(_bound(_words("text"), _shingles)).alias("shingle"))
        .join(near(by_shingle.select("shingle").distinct()), "shingle", "left_semi")
        .groupBy("doc_id", "version")
        .agg(F.collect_set("shingle").alias("held"))
    )
    common = _bound(
        F.array_intersect(F.transform("shingles", lambda s: s["shingle"]), F.col("held")),
        lambda h: F.aggregate(
            F.filter("shingles", lambda s: F.array_contains(h, s["shingle"])), F.lit(0.0), lambda a, s: a + s["weight"]
        ),
    )
    return (
        held.join(candidates, "doc_id")
        .join(near(weighted), "item_id")
        .select("doc_id", "item_id", (common / F.col("total")).alias("similarity"))
        .where(F.col("similarity") >= similarity - 1e-9)
        .groupBy("doc_id", "item_id")
        .agg(F.max("similarity").alias("similarity"))
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, those without an id included."""
    leaks = materialize(benchmark_matches(docs, benchmark).select(F.col("doc_id").alias("leak")).distinct(), "benchmark-leaks")
    return docs.join(leaks, F.col("doc_id") == F.col("leak"), "left_anti")
