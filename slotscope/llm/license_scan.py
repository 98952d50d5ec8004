"""Finding license texts, file headers and notices by MinHash over overlapping windows.

Every template is a set of four-word shingles; four words are the shortest
notice, an SPDX line.  Punctuation and comment marks do not count.  A document
that holds enough shingles of templates of one size is read in windows of
shingles a little longer than the template, overlapping so that a notice
always lies wholly inside one.  Such a window and its template are similar by
at least a known amount, from which the number of MinHash bands follows that
makes them share a band with a probability of at least ``CATCH``.  Templates
found that way are compared exactly: the share of their shingles that the
window holds.

Documents are handled where they lie; nothing is shuffled.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Mapping, Sequence
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slotscope.llm.wordhash import mix, shingle_hashes, text_chunks, word_hashes

SHINGLE_WORDS = 4
CATCH = 1 - 1e-6
MAX_TEMPLATES = 10_000  # all are sent to every task

_LOW_BITS = np.uint64((1 << 22) - 1)
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[ord(mark) for mark in string.punctuation]] = ord(" ")

_GNU_HEADER = (
    "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, "
    "either version {} of the License, or (at your option) any later version."
)
_GNU_ONLY = "This work is licensed under the GNU {}, version {}."
_GNU = {
    "GPL-1.0": ("General Public License", "1"),
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}

# Short notices and file headers that authors put into texts to name a license.
NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
} | {name: [_GNU_ONLY.format(*of), _GNU_HEADER.format(*of)] for name, of in _GNU.items()}


def standard_templates() -> dict[str, list[str]]:
    """Notices, SPDX lines and the license texts in the folder ``licenses``."""
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in (files("slotscope.llm") / "licenses").iterdir()}
    return {
        name: [f"SPDX-License-Identifier: {name}", *NOTICES.get(name, []), *([texts[name]] if name in texts else [])]
        for name in sorted(NOTICES.keys() | texts.keys())
    }


def _without_punctuation(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with ASCII marks and typographic quotes and dashes as spaces."""
    plain = _PLAIN[data]
    at = np.flatnonzero(data[:-2] == 0xE2)
    at = at[data[at + 1] == 0x80]  # U+2000 to U+203F
    for k in range(3):
        plain[at + k] = ord(" ")
    return plain


def _chunk_shingles(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, shingles, offsets)`` of runs of texts."""
    for first, data, offsets in text_chunks(texts):
        yield first, *shingle_hashes(*word_hashes(_without_punctuation(data), offsets), SHINGLE_WORDS)


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        shifted = np.concatenate([values[step:], np.full(min(step, len(values)), np.iinfo(np.uint64).max)])
        values = np.minimum(values, shifted)
        done += step
    return values


class _SizedTemplates:
    """Templates of one size with their window and MinHash bands."""

    def __init__(self, size: int, templates: list[tuple[str, np.ndarray]], containment: float) -> None:
        self.templates = templates
        self.stride = max(1, size // 4)
        self.window = size + self.stride - 1
        self.held = held = math.ceil(containment * size - 1e-9)
        self.shingles = np.unique(np.concatenate([t for _, t in templates]))
        similarity = held / (self.window + size - held)
        self.bands = 1 if similarity == 1 else math.ceil(math.log(1 - CATCH) / math.log(1 - similarity))
        self.factors = mix(np.arange(1, self.bands + 1, dtype=np.uint64)) | np.uint64(1)
        self.by_band = []
        for factor in self.factors:
            values = np.array([(t * factor).min() for _, t in templates], np.uint64)
            present = np.zeros(1 << 16, bool)
            present[self._slots(values)] = True
            self.by_band.append((values, present))

    @staticmethod
    def _slots(values: np.ndarray) -> np.ndarray:
        return (values & np.uint64(0xFFFF)).astype(np.int64)

    def candidates(self, shingles: np.ndarray) -> set[tuple[int, int]]:
        """``(first shingle, template)`` of the windows that share a band."""
        found = set()
        for factor, (values, present) in zip(self.factors, self.by_band):
            minima = _window_minima(shingles * factor, self.window)[:: self.stride]
            for w in np.flatnonzero(present[self._slots(minima)]):
                found.update((int(w) * self.stride, int(t)) for t in np.flatnonzero(values == minima[w]))
        return found


def _distinct_notices(found: list[tuple[int, float, int, int, str]]) -> list[tuple[str, float, int]]:
    """Longest match first; one that overlaps a longer one is the same notice."""
    kept: list[tuple[int, float, int, int, str]] = []
    for match in sorted(found, key=lambda m: (-m[0], -m[1], m[2], m[4])):
        _, _, start, end, name = match
        if all(name != k[4] and (end <= k[2] or start >= k[3]) for k in kept):
            kept.append(match)
    return sorted((name, share, start) for _, share, start, _, name in kept)


def _scan_task(templates: list[tuple[str, str]], containment: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_size: dict[int, list[tuple[str, np.ndarray]]] = {}
        for first, shingles, ends in _chunk_shingles(pa.array([text for _, text in templates], pa.string())):
            for k, (name, _) in enumerate(templates[first : first + len(ends) - 1]):
                distinct = np.unique(shingles[ends[k] : ends[k + 1]])
                if len(distinct):
                    by_size.setdefault(len(distinct), []).append((name, distinct))
        sized = [_SizedTemplates(size, group, containment) for size, group in sorted(by_size.items())]
        known = np.zeros(1 << 22, bool)  # by the lowest bits of a shingle
        for group in sized:
            known[(group.shingles & _LOW_BITS).astype(np.int64)] = True
        for batch in batches:
            out: list[tuple[int, str, float, int]] = []
            for first, shingles, ends in _chunk_shingles(batch.column(1)):
                found: dict[int, list[tuple[int, float, int, int, str]]] = {}
                at = np.flatnonzero(known[(shingles & _LOW_BITS).astype(np.int64)])
                for group in sized:
                    # Only texts with enough of the shingles can hold a template.
                    own = at[np.isin(shingles[at], group.shingles)]
                    held = np.diff(np.searchsorted(own, ends))
                    for k in np.flatnonzero(held >= group.held).tolist():
                        text = shingles[ends[k] : ends[k + 1]]
                        for start, t in group.candidates(text):
                            name, template = group.templates[t]
                            end = min(start + group.window, len(text))
                            n = int(np.isin(template, text[start:end]).sum())
                            if n >= group.held:
                                found.setdefault(k, []).append((n, n / len(template), start, end, name))
                for k in sorted(found):
                    out.extend((first + k, *notice) for notice in _distinct_notices(found[k]))
            rows, names, shares, starts = list(zip(*out)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(names, pa.string()), pa.array(shares, pa.float64()), pa.array(starts, pa.int64())],
                names=["doc_id", "license", "containment", "first_word"],
            )

    return run


def license_notices(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    containment: float = 0.8,
) -> DataFrame:
    """``doc_id, license, containment, first_word`` for each notice found.

    ``templates`` has the texts that name each license, by default the
    ``standard_templates``.  One row per document and license, with the window
    that holds most of a template and comes first; of notices that overlap,
    only the longest counts.  Null, empty and clean texts give no row;
    repeated rows are scanned each.  A template shorter than a shingle is only
    found as the whole text.
    """
    named = standard_templates() if templates is None else templates
    texts = [(name, text) for name, own in named.items() for text in own]
    if len(texts) > MAX_TEMPLATES:
        raise ValueError(f"at most {MAX_TEMPLATES} templates can be sent to every task")
    rows = docs.select(id_column, text_column)
    id_type = rows.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(
        _scan_task(texts, containment), f"doc_id {id_type}, license string, containment double, first_word long"
    )
