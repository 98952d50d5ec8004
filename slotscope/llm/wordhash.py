"""Hashes of words and word shingles for whole Arrow batches of texts.

Used inside ``mapInArrow`` tasks.  A batch's texts lie back to back in one
byte buffer, so every step below is one numpy pass over that buffer instead of
a Python loop over words.  Words are runs of bytes other than space and
0x09-0x0D, with A-Z lower-cased; those bytes never occur inside a multi-byte
UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEPARATORS = bytes([0x20, *range(0x09, 0x0E)])
CHUNK_BYTES = 4 << 20  # texts are hashed in pieces of about this size

_U64 = np.uint64
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finalizer (splitmix64), elementwise."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=_U64) * _U64(_MULTIPLIER))
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[list(SEPARATORS)] = 0
    return codes


_CODES = _byte_codes()
_IS_WORD = _CODES != 0
_powers: dict[str, np.ndarray] = {}


def _power_table(kind: str, size: int) -> np.ndarray:
    table = _powers.get(kind)
    if table is None or len(table) < size:
        base = _MULTIPLIER if kind == "up" else pow(_MULTIPLIER, -1, 1 << 64)
        steps = np.full(max(size, CHUNK_BYTES), base, dtype=_U64)
        steps[0] = 1
        table = _powers[kind] = np.multiply.accumulate(steps)
    return table


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, offsets)`` for runs of rows of bounded size.

    A null text has no bytes.  One text is never split, so a chunk is larger
    than ``CHUNK_BYTES`` only when it is a single long text.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word, and each text's first word as offsets."""
    is_word = _IS_WORD[data]
    starts = is_word.copy()
    starts[1:] &= ~is_word[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    starts[begins] = is_word[begins]
    at = np.flatnonzero(starts)
    if not len(at):
        return np.zeros(0, _U64), np.zeros(len(offsets), np.int64)
    # Polynomial in the byte's position, shifted back to the word's start.
    sums = np.add.reduceat(_CODES[data] * _power_table("up", len(data))[: len(data)], at)
    return mix(sums * _power_table("down", len(data))[at]), np.searchsorted(at, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``width`` words, in order, with offsets.

    A text of fewer words (but at least one) has its whole sequence as its one
    shingle; a text without words has none.
    """
    lengths = np.diff(offsets)
    counts = np.where(lengths >= width, lengths - width + 1, np.minimum(lengths, 1))
    out_offsets = np.concatenate([[0], np.cumsum(counts)])
    total = int(out_offsets[-1])
    # Position of each shingle's first word.
    first = np.arange(total) + np.repeat(offsets[:-1] - out_offsets[:-1], counts)
    left = np.repeat(offsets[1:], counts) - first
    padded = np.concatenate([words, np.zeros(width, _U64)])
    shingles = np.zeros(total, _U64)
    for k in range(width):
        word = padded[first + k]
        if k:
            word = np.where(left > k, word, _U64(k))
        shingles = shingles * _U64(_MULTIPLIER) + word
    return mix(shingles), out_offsets
