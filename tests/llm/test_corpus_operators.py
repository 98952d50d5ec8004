"""The corpus operators against brute force and round trips on small rows.

All texts, chat turns and pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from corpus_pipeline import one_of_each_group
from slotscope.llm import quality, vector_search, warc_archive
from slotscope.llm.chat_format import conversation_digests, formatted_conversations
from slotscope.llm.decontamination import benchmark_matches
from slotscope.llm.license_scan import license_notices, standard_templates
from slotscope.llm.near_duplicates import near_duplicate_groups
from slotscope.llm.quality import quality_scores
from slotscope.llm.ring_sharding import with_shards
from slotscope.llm.source_mixing import mixed, pfair_period
from slotscope.llm.toxicity import MisspellingMatcher, text_score, toxicity_scores
from slotscope.llm.vector_search import quantized, top_k_products
from slotscope.llm.warc_archive import publish, read_archive, write_archive

DOCS = "doc_id long, text string"


def _word(rng: random.Random) -> str:
    return "".join(rng.choice("abcdefghij") for _ in range(7))


def _shingles(words: list[str], width: int) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    rows: list[tuple[int | None, str | None]] = [(900, None), (901, ""), (902, " \t"), (903, "One two"), (904, "one TWO"), (None, "one two")]
    for group in range(12):
        base = [_word(rng) for _ in range(rng.choice([6, 40, 120]))]
        for copy in range(8):
            words = list(base)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = _word(rng)
            rows.append((group * 10 + copy, " ".join(words)))
    sets = {i: _shingles((t or "").lower().split(), 5) for i, t in rows if i is not None}
    label = {i: i for i in sets}
    for _ in sets:
        for a, left in sets.items():
            for b, right in sets.items():
                if left and right and 100 * len(left & right) >= 80 * len(left | right):
                    label[a] = min(label[a], label[b])
    got = near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] is not None} == label
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)
    assert len(got) == len(rows)


def test_rows_that_repeat_an_id_are_kept_once(spark):
    rows = [(1, "one two three four five six")] * 30 + [(2, "one two three four five six")] * 3
    rows += [(3, "b other words"), (3, "a other words"), (4, "alone"), (None, "no id"), (None, "no id either")]
    got = one_of_each_group(spark, spark.createDataFrame(rows, DOCS), "").collect()
    want = [(1, rows[0][1]), (3, "a other words"), (4, "alone"), (None, "no id"), (None, "no id either")]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_vector_search_equals_brute_force(spark):
    rng = random.Random(4)
    vectors = [(i, [rng.uniform(-1, 1) for _ in range(20)]) for i in range(300)]
    vectors[7] = (7, vectors[8][1])  # a tie
    odd = [(1000, None), (1001, [float("nan")] * 20), (1002, [None] * 20)]
    rows = quantized(spark.createDataFrame(vectors + odd, "id long, v array<double>"), "id", "v")
    got = {tuple(r) for r in top_k_products(rows.where("id % 50 = 0"), rows, 5).collect()}
    whole = {i: [int(256 * x // 1) for x in v] for i, v in vectors}
    want = set()
    for q in range(0, 300, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    assert got == want


def test_several_blocks_of_queries_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 16)
    monkeypatch.setattr(vector_search, "ROW_BLOCK", 64)
    monkeypatch.setattr(vector_search, "GROUP_ROWS", 128)
    matrix = np.random.default_rng(5).integers(-40, 40, (2000, 9))
    matrix[1000:1400] = matrix[0]  # a very common vector
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "id long, vector array<long>")
    got = {tuple(r) for r in top_k_products(rows.where("id % 10 = 0"), rows, 5).collect()}
    want = set()
    for q in range(0, 2000, 10):
        scores = matrix @ matrix[q]
        best = [i for i in np.lexsort((np.arange(2000), -scores)) if i != q][:5]
        want |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert got == want
    assert top_k_products(rows.limit(0), rows, 5).count() == top_k_products(rows, rows.limit(0), 5).count() == 0


def test_shards_differ_by_one_row_and_growth_moves_few(spark):
    rows = spark.range(5000).selectExpr("id AS doc_id", "'old' AS slot")
    before, after = ({r["doc_id"]: (r["shard"], r["slot"]) for r in with_shards(rows, rows.doc_id, n).collect()} for n in (10, 11))
    slots = defaultdict(list)
    for shard, slot in before.values():
        slots[shard].append(slot)
    assert all(sorted(s) == list(range(500)) for s in slots.values()) and len(before) == 5000
    assert sum(before[i][0] != after[i][0] for i in before) < 2500
    assert with_shards(rows.limit(0), rows.doc_id, 10).count() == 0


def test_every_prefix_of_a_period_is_within_a_block_of_the_targets():
    shares = [1, 5, 17, 77]
    counts = Counter()
    for slot, source in enumerate(pfair_period(shares), 1):
        counts[source] += 1
        assert all(abs(counts[s] - slot * share / 100) < 1 for s, share in enumerate(shares))


def test_mixing_keeps_every_row(spark):
    rows = spark.range(3000).selectExpr("id AS doc_id", "CASE WHEN id % 3 = 0 THEN 'a' WHEN id % 7 = 0 THEN null ELSE 'b' END AS source")
    got = mixed(rows, block_docs=10).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(3000))
    assert len({(r["mix_slot"], r["mix_offset"]) for r in got}) == 3000
    assert mixed(rows.limit(0)).count() == 0


def test_long_mixes_stay_within_a_block_of_the_targets(spark):
    sizes = {"hot": 12000} | {f"s{i}": 1000 + i for i in range(20)}
    rows = spark.createDataFrame(list(sizes.items()), "source string, n int").selectExpr("source", "explode(sequence(1, n)) AS doc_id")
    total = sum(n**0.7 for n in sizes.values())
    got = sorted((r["mix_slot"], r["source"], r["on_target"]) for r in mixed(rows, block_docs=1).collect())
    assert [slot for slot, _, _ in got] == list(range(sum(sizes.values())))
    counts = Counter()
    for slot, source, on_target in got:
        counts[source] += 1
        if on_target:
            assert all(abs(counts[s] - (slot + 1) * n**0.7 / total) < 1 for s, n in sizes.items())
    assert sum(on_target for _, _, on_target in got) > 20_000


def test_benchmark_matches_equal_brute_force(spark):
    rng = random.Random(5)
    items, docs, want = [(99, None), (98, "")], [(-1, None), (-2, "")], set()
    for item in range(20):
        words = [_word(rng) for _ in range(rng.randint(5, 70))]
        items.append((item, " ".join(words)))
        for copy in range(8):
            changed = list(words)
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                changed[rng.randrange(len(words))] = _word(rng)
            around = [[_word(rng) for _ in range(rng.randint(0, 50))] for _ in range(2)]
            docs.append((item * 100 + copy, " ".join(around[0] + changed + around[1])))
            shingles = _shingles(words, 5)
            if len(shingles & _shingles(changed, 5)) >= 0.8 * len(shingles):
                want.add((item * 100 + copy, item))
    got = benchmark_matches(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == want


def test_benchmark_items_with_a_common_prompt_equal_brute_force(spark):
    rng = random.Random(8)
    prompt, items, docs = [_word(rng) for _ in range(40)], {}, {}
    for item in range(60):
        own = [_word(rng) for _ in range(rng.choice([3, 8, 12, 20, 30]))]
        items[item] = prompt + own if item < 50 else own + [_word(rng) for _ in range(21)]
        for copy in range(6):
            changed = list(own if copy % 2 and item < 50 else items[item])
            for _ in range(copy // 2):
                changed.insert(rng.randrange(len(changed)), _word(rng))
            docs[item * 10 + copy] = [_word(rng) for _ in range(rng.randrange(9))] + changed + [_word(rng) for _ in range(9)]
    shingles = {i: _shingles(words, 5) for i, words in items.items()}
    used, want = Counter(s for own in shingles.values() for s in own), set()
    for doc, words in docs.items():
        held = _shingles(words, 5)
        for item, own in shingles.items():
            if sum(1 / used[s] for s in own & held) >= 0.8 * sum(1 / used[s] for s in own) - 1e-9:
                want.add((doc, item))
    frames = [spark.createDataFrame([(i, " ".join(w)) for i, w in rows.items()], f"{name} long, text string") for name, rows in (("doc_id", docs), ("item_id", items))]
    assert {(r["doc_id"], r["item_id"]) for r in benchmark_matches(*frames).collect()} == want


def test_chat_format_reads_back_whatever_the_texts_hold(spark):
    parts = ["\\", "<|", "<", "|", "<|end|>", "<|next|>", "<|text|>", "é", "\n", "ok", ""]
    rng = random.Random(6)
    turns = [
        (conv, turn, rng.choice(["user", "assistant", "assistant", "<|x"]), "".join(rng.choices(parts, k=5)))
        for conv in range(60)
        for turn in range(6)
    ]
    got = conversation_digests(formatted_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")))
    for row in got.collect():
        own = [t for t in turns if t[0] == row["conv_id"]]
        loss = "".join(t[3] for t in own if t[2] == "assistant")
        assert row["n_turns"] == 6 and row["loss_chars"] == len(loss)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{t[2]}\n{t[3]}\n" for t in own).encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()


def test_chat_format_of_nulls_repeated_rows_and_no_rows(spark):
    schema = "conv_id long, turn long, role string, text string, extra int"
    rows = [(1, 0, "user", None, 1), (1, 1, None, "a", 1), (1, None, "user", "first", 1), (1, 2, "assistant", "b", 1), (1, 2, "assistant", "b", 2), (None, 1, None, None, 3)]
    got = {r["conv_id"]: r for r in formatted_conversations(spark.createDataFrame(rows, schema)).collect()}
    assert got[1]["formatted"] == (
        "<|start|>user<|text|>first<|next|><|end|><|start|><|text|>a<|end|><|start|>assistant<|text|>b<|next|>b<|end|>"
    )
    assert [got[1]["formatted"][start : start + length] for start, length in got[1]["loss_spans"]] == ["b", "b"]
    assert got[None]["formatted"] == "<|start|><|text|><|end|>" and got[None]["loss_spans"] == []
    assert formatted_conversations(spark.createDataFrame([], schema)).count() == 0


def test_loss_spans_of_a_conversation_longer_than_a_block(spark):
    turns = [(1, i, "assistant" if i % 3 else "user", "é" * (i % 7)) for i in range(1500)]
    row = formatted_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).first()
    data = row["formatted"].encode()
    assert [data[start : start + length].decode() for start, length in row["loss_spans"]] == [t[3] for t in turns if t[2] == "assistant"]


def test_license_notices_are_found_and_similar_ones_told_apart(spark):
    gpl = "This work is licensed under the GNU General Public License, version 3."
    docs = [(1, f"some words before {gpl} and after"), (2, "Released under the MIT License."), (3, None), (4, ""), (5, "the license of " * 9)]
    got = {(r["doc_id"], r["license"]) for r in license_notices(spark.createDataFrame(docs, DOCS)).collect()}
    assert got == {(1, "GPL-3.0"), (2, "MIT")}


def test_license_texts_headers_and_spdx_lines_are_found(spark):
    texts = {name: own[-1] for name, own in standard_templates().items()}
    header = "# Licensed under the Apache License, Version 2.0 (the “License”);\n# you may not use this file except in compliance"
    gpl = "it under the terms of the GNU General Public License as published by\n * the Free Software Foundation, either version 2 of the License, or\n * (at your option) any later version."
    cases = [
        (header, "Apache-2.0"),
        ("/* This program is free software; you can redistribute it and/or modify\n * " + gpl, "GPL-2.0"),
        ("Released under the MIT License, see the file", "MIT"),
        ("// SPDX-License-Identifier: MIT\nint main", "MIT"),
        ("x SPDX-License-Identifier: GPL-3.0-or-later", "GPL-3.0"),
        ("This work is licensed under the GNU General Public License, version 3 or later", "GPL-3.0"),
        *((f"Copyright (c) 2020 A. Name\n\n{text}\nand more", name) for name, text in texts.items()),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], DOCS)
    got = sorted((r["doc_id"], r["license"]) for r in license_notices(docs).collect())
    assert got == [(i, name) for i, (_, name) in enumerate(cases)]


def test_misspelled_terms_match_within_one_letter():
    matcher = MisspellingMatcher(["rotten", "vile"])
    found = {w: matcher.match(w) for w in ("rotten", "roten", "rottten", "r0tten", "rooten", "rtten", "vile", "vole", "rot")}
    assert found["rotten"] == ("rotten", 0) and found["vile"] == ("vile", 0)
    assert all(found[w] == ("rotten", 1) for w in ("roten", "rottten", "r0tten", "rooten", "rtten"))
    assert found["vole"] is None and found["rot"] is None


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(7)
    docs, labels = [(9000, None), (9001, "")], []
    for i in range(600):
        words, bad = [_word(rng) for _ in range(30)], i % 5 == 0
        if bad:
            words[rng.randrange(30)] = "rotten"
        docs.append((i, " ".join(w + "%%%" * (i % 7 == 0) for w in words)))
        labels.append((i, int(i % 7 != 0), int(bad)))
    return spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_toxicity_on_held_out_documents(labelled):
    docs, labels = labelled
    got = {r["doc_id"]: r["predicted"] for r in toxicity_scores(docs, labels.where("doc_id < 400")).collect()}
    assert len(got) == 602 and got[9000] == got[9001] == 0
    assert sum(got[i] == (i % 5 == 0) for i in range(400, 600)) >= 190


def test_misspellings_absent_from_the_labels_count_unless_they_are_ordinary_words(spark, labelled):
    docs, labels = labelled
    # Made up for the test: "rotter" stands in clean labelled documents, the other spellings in none.
    clean = [(7000 + i, f"the rotter number {i} is fine") for i in range(5)]
    new = [(8000, "you r0tten thing"), (8001, "so rottten"), (8002, "one more rotter here"), (8003, "a kitten")]
    marks = spark.createDataFrame([(i, 1, 0) for i, _ in clean], labels.schema)
    got = toxicity_scores(docs.union(spark.createDataFrame(clean + new, DOCS)), labels.union(marks)).where("doc_id between 8000 and 8003")
    assert {r["doc_id"]: r["predicted"] for r in got.collect()} == {8000: 1, 8001: 1, 8002: 0, 8003: 0}


def test_quality_on_held_out_documents(labelled):
    docs, labels = labelled
    got = {r["doc_id"]: r["score"] for r in quality_scores(docs, labels.where("doc_id < 400")).collect()}
    assert len(got) == 602
    assert sum((got[i] >= 0.5) == (i % 7 != 0) for i in range(400, 600)) >= 190


def test_all_unlabelled_documents_take_part_in_training(spark, labelled, monkeypatch):
    docs, labels = labelled
    more = spark.range(10_000, 22_000).selectExpr("id AS doc_id", "concat('some plain words ', id, ' and a few more of them') AS text")
    sizes, fitted = [], quality._fitted
    monkeypatch.setattr(quality, "_fitted", lambda rows, view: sizes.append(rows.count()) or fitted(rows, view))
    assert quality_scores(docs.union(more), labels).count() == 12_602
    assert max(sizes) > 12_000


def test_archive_round_trip_and_repeated_publishing(spark, tmp_path):
    pages = [(i, f"http://x.example/{i}", "é" * 600 if i % 4 == 0 else f"page {i}") for i in range(40)] + [(50, None, None)]
    folder = f"file://{tmp_path}/archive"
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    write_archive(frame, folder, file_bytes=500)
    publish(spark, folder)
    got = {r["page_id"]: r for r in read_archive(spark, folder).collect()}
    assert len(got) == 41
    for page_id, _, html in pages:
        row, first = got[page_id], page_id % 4 != 0 or page_id in (36, 50)
        assert row["record_type"] == ("response" if first else "revisit")
        assert row["refers_to"] == (None if first else 36)
        assert row["payload_digest"] == hashlib.sha1((html or "").encode()).hexdigest()
        assert (bytes(row["payload"]) if first else None) == ((html or "").encode() if first else None)


def test_archive_shards_are_even_when_ids_have_gaps(spark, tmp_path):
    pages = [(i, f"http://x.example/{i}", f"page {i}") for i in [*range(400), 10**15]]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = f"file://{tmp_path}/archive"
    manifest = write_archive(frame, folder, shard_bytes=20_000).groupBy("shard").sum("records").collect()
    assert len(manifest) >= 10 and max(n for _, n in manifest) <= 45
    assert read_archive(spark, folder).count() == 401


def test_archive_shards_stay_small_inside_one_large_id_range(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc_archive, "RANGES", 8)
    pages = [(i % 390, f"http://x.example/{i}", f"page {i:03d}") for i in range(400)]  # ten ids come twice
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4)
    folder = f"file://{tmp_path}/archive"
    manifest = write_archive(frame, folder, shard_bytes=5080).orderBy("shard").collect()  # ten pages of 508 bytes
    assert sum(r["records"] for r in manifest) == 400
    assert max(r["records"] for r in manifest) <= 11
    assert [r["shard"] for r in manifest] == list(range(40))
    again = write_archive(frame, f"{folder}-again", shard_bytes=5080).orderBy("shard").collect()
    assert [(r["name"], r["sha256"]) for r in again] == [(r["name"], r["sha256"]) for r in manifest]


def test_archive_of_no_pages_and_of_one_very_long_page(spark, tmp_path):
    frame = spark.createDataFrame([(1, None, "long page " * 500_000), (2, None, "")], "page_id long, url string, html string")
    for name, pages in {"none": frame.where("page_id > 2"), "long": frame}.items():
        write_archive(pages, f"file://{tmp_path}/{name}", shard_bytes=1000)
        got = {r["page_id"]: r["payload_bytes"] for r in read_archive(spark, f"file://{tmp_path}/{name}").collect()}
        assert got == ({} if name == "none" else {1: 5_000_000, 2: 0})


def test_quotations_end_and_single_marks_quote_nothing():
    # Made-up abuse and quotations.
    matcher, weights = MisspellingMatcher(["rotten"]), {"rotten": 0.9, "~rotten": 0.7}
    filler = "plain words " * 300
    quoted = lambda text: [one[3] for one in matcher.matches(text)]
    assert quoted('he said "you rotten egg" and left, rotten thing') == [True, False]
    assert quoted(f'a 5" pipe {filler} you r0tten thing') == [False]
    assert quoted(f'a 5" pipe {filler} you "r0tten" thing') == [True]
    assert quoted('a 5" pipe, rotten\nand a 7" one, rotten') == [False, False]
    score = lambda text: text_score(matcher.matches(text), weights)
    assert score('he said "rotten egg"') < score("a rotten egg")
    assert score(f"rotten {filler} end") < score("rotten, so rotten")
