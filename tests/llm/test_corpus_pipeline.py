"""Every stage of the corpus pipeline, and all of them, on odd rows.  All texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline
from slotscope.session import shared_folder
from slotscope.sources.versions import matching_paths

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, `a.b` string, shard string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A data folder with labels and a benchmark for the documents below."""
    path = str(tmp_path_factory.mktemp("corpus"))
    labels = [(i, int(i % 5 != 0), 0) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [(1, _text(7, 40)), (2, None), (None, "no id")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    _docs(spark).write.parquet(f"{path}/documents.parquet")
    return path


def _text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(words))


def _docs(spark):
    texts = {i: _text(100 + i, 60) if i % 5 else "%%% $$ 00 " * 20 + str(i) for i in range(200)}
    texts[201] = texts[201 - 200]  # a copy of document 1
    texts[202] = f"{_text(9, 20)} {_text(7, 40)} {_text(10, 20)}"  # holds the benchmark item
    texts |= {203: None, 204: "", 205: _text(11, 150_000)}
    rows = [(i, t, "en", "hot" if i % 3 else None, None, f"x{i}", "old") for i, t in texts.items()]
    rows += [rows[3]] * 4 + [(None, "no id " + _text(12, 30), None, None, 1, None, None)] * 2
    return spark.createDataFrame(rows, COLUMNS)


def _ids(docs):
    return sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in docs.select("doc_id").collect())


@pytest.mark.parametrize("name, stage", pipeline.STAGES[:-1])
def test_stages_keep_columns_and_take_empty_tables(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = stage(spark, docs, folder)
    assert kept.dtypes == docs.dtypes
    assert stage(spark, docs.limit(0), folder).count() == 0
    everything, left = _ids(docs), _ids(kept)
    gone = {i for _, i in everything} - {i for _, i in left}
    assert left.count((True, 0)) == 2  # rows without an id stay
    if name == "quality classifier":
        assert gone and all(i % 5 == 0 for i in gone if i < 200)
    elif name == "near-duplicate removal":
        assert gone >= {201} and not gone & {3, 205} and left.count((False, 3)) == 1
    elif name == "benchmark decontamination":
        assert gone == {202}
    else:
        assert left == everything


def test_all_stages_in_a_row(spark, folder):
    tables = lambda: set(matching_paths(spark, f"{shared_folder(spark)}/slotscope/*"))
    before = tables()
    result = pipeline.run(spark, folder)
    assert [path.rpartition("/")[2][:8] for path in tables() - before] == ["sharding"]
    rows = result.collect()
    ids = [r["doc_id"] for r in rows if r["doc_id"] is not None]
    assert len(ids) == len(set(ids)) and {1, 3, 205} <= set(ids) and not {201, 202} & set(ids)
    assert {r["a.b"] for r in rows if r["doc_id"] == 3} == {"x3"}
    places = sorted((r["shard"], r["slot"]) for r in rows)
    sizes = [sum(s == shard for s, _ in places) for shard in range(pipeline.SHARDS)]
    assert max(sizes) - min(sizes) <= 1 and len(set(places)) == len(rows)
