"""Piece ids equal those of the SentencePiece library.  All texts are made up."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotscope.llm.piece_encoding import PieceEncoder, read_model, with_decoded_text, with_piece_ids


@pytest.fixture(scope="module")
def model() -> bytes:
    return read_model()


@pytest.fixture(scope="module")
def encoder(model) -> PieceEncoder:
    return PieceEncoder(model)


@settings(max_examples=500, deadline=None)
@given(st.text(max_size=60) | st.text(alphabet="aehinrst ▁\n0é漢", max_size=80))
def test_any_text_is_encoded_as_by_the_library(encoder, text):
    assert encoder.encode(text).tolist() == encoder.processor.encode(text)


def test_pieces_in_any_order_are_encoded_as_by_the_library(encoder):
    rng, pieces = random.Random(13), list(encoder.ids)
    for _ in range(5000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 7))).replace("▁", " ")
        assert encoder.encode(text).tolist() == encoder.processor.encode(text)


@pytest.mark.parametrize("part", [" ", "a", "\n", "=", "é", "漢字", "ab" * 40])
def test_long_runs_are_encoded_as_by_the_library(encoder, part):
    for n in (1, 2, 3, 17, 64, 1001):
        for text in (part * n, "x" + part * n + "the end"):
            assert encoder.encode(text).tolist() == encoder.processor.encode(text)


def test_documents_are_encoded_and_read_back(spark, model, encoder):
    texts = [None, "", " ", "two  words", "two  words", "</s><0x0A>\x00", "tall 漢 \U0001f600", "no blank" * 90_000, "q" * 300_000]
    rows = [(i, t, [i], "old") for i, t in enumerate(texts)] + [(None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.b` array<int>, ids string")
    got = with_decoded_text(with_piece_ids(docs, model), model).collect()
    assert len(got) == len(rows)
    want = {i: encoder.processor.encode(t or "") + [encoder.processor.eos_id()] for i, t, _, _ in rows}
    for row in got:
        assert row["ids"] == want[row["doc_id"]] and row["decoded"] == (row["text"] or "")
        assert row["a.b"] == ([row["doc_id"]] if row["doc_id"] is not None else None)
    assert with_piece_ids(docs.limit(0), model).count() == 0
