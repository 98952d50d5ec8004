"""Encoding texts with a SentencePiece model of merges, and decoding them again.

Merging starts from single characters and joins the two neighbours whose
joined piece scores best, until no join is a piece.  The result is found here
without repeating those merges for the text: it is the one sequence of pieces in which
every two neighbours stay apart when just the two of them are merged anew.
An Aho-Corasick automaton gives the longest piece at each position; it is
taken if it suits the piece before, else the next shorter one is tried.  A
position from which no piece leads on is marked as failed and never tried again.

Texts are cut where no piece of the model can lie across: before a blank, and
between kinds of characters that no piece has both of, such as letters and marks.
The parts are encoded one by one, and each worker remembers those it has met.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

MODEL_FILE = "piece_bpe_32k.model"
BLANK = "▁"  # stands for a space inside pieces
ROWS_AT_ONCE = 500
_REMEMBERED = 1 << 19  # words or pairs of pieces
_REMEMBERED_LENGTH = 64  # longer words are rarely met again


class _Memory(dict):
    """Remembers what ``work`` returns, for a bounded number of keys."""

    def __init__(self, work) -> None:
        super().__init__()
        self.work = work

    def __missing__(self, key):
        value = self.work(key)
        if len(key) <= _REMEMBERED_LENGTH:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[key] = value
        return value


class PieceEncoder:
    """Encodes texts as the SentencePiece library does with the same model.

    ``model`` is the content of a model file: one trained by merges, with byte
    pieces for unknown characters and without user-defined symbols.
    """

    def __init__(self, model: bytes) -> None:
        self.processor = own = SentencePieceProcessor(model_proto=model)
        special = lambda i: own.is_control(i) or own.is_unknown(i) or own.is_byte(i)
        self.ids = {own.id_to_piece(i): i for i in range(own.vocab_size()) if not special(i)}
        self.scores = {piece: own.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [own.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(own.is_byte, self.bytes)):
            raise ValueError("the model has no byte pieces")
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1:
                self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        self.words = re.compile(_word_pattern(self.ids))
        self.shorter = _Memory(self._shorter)
        self.suits = _Memory(self._suits)
        self.packed = _Memory(lambda piece: array("i", self._piece_ids(piece)).tobytes())
        self.known = _Memory(lambda word: b"".join(map(self.packed.__getitem__, self.pieces(word))))

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text, by merging; equal scores go from left to right."""
        parts = list(text)
        while len(parts) > 1:
            joined = [self.scores.get(a + b, float("-inf")) for a, b in zip(parts, parts[1:])]
            best = max(joined)
            if best == float("-inf"):
                break
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _suits(self, pair: tuple[str, str]) -> bool:
        return self.merged("".join(pair)) == [part for part in pair if part]

    def _shorter(self, piece: str) -> str:
        """The longest piece that begins ``piece``, its first character at least; '' for one character."""
        return next((piece[:n] for n in range(len(piece) - 1, 1, -1) if piece[:n] in self.ids), piece[: len(piece) > 1])

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text in which spaces are already ``BLANK``."""
        size, suits, shorter = len(text), self.suits, self.shorter
        longest = [1] * size
        for end, length in self.automaton.iter(text):
            longest[end - length + 1] = length  # later ends are longer pieces
        longest.append(0)
        failed = bytearray(size + 1)
        found: list[str] = []
        at, before, piece = 0, "", text[: longest[0]]
        while at < size:
            while piece and (failed[at + len(piece)] or not suits[before, piece]):
                piece = shorter[piece]
            if piece:
                found.append(piece)
                at += len(piece)
                before, piece = piece, text[at : at + longest[at]]
            else:
                failed[at] = 1
                piece = found.pop()
                at -= len(piece)
                before = found[-1] if found else ""
        return found

    def _piece_ids(self, piece: str) -> list[int]:
        return [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, without begin and end ids."""
        words = self.words.findall(self.processor.normalize(text))
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)


def _word_pattern(pieces: Iterable[str]) -> str:
    """A pattern for parts of a text that no piece reaches across."""
    pieces = [piece for piece in pieces if len(piece) > 1]
    if any(BLANK in piece.lstrip(BLANK) for piece in pieces):
        return r"(?s:.+)"
    kinds: dict[str, set[str]] = {}  # each character's kind: all those it is linked to by pieces
    for piece in pieces:
        merged = set(piece) - {BLANK}
        for kind in {id(kinds[c]): kinds[c] for c in merged if c in kinds}.values():
            merged |= kind
        kinds |= dict.fromkeys(merged, merged)
    groups = {id(kind): "".join(sorted(kind)) for kind in kinds.values()}
    runs = "|".join(f"[{re.escape(group)}]+" for group in sorted(groups.values(), key=len, reverse=True))
    return f"{BLANK}*(?:{runs}|[^{BLANK}])|{BLANK}+" if runs else "(?s:.)"


@cache
def _encoder(model: bytes) -> PieceEncoder:
    """One encoder per worker, which keeps its memory from task to task."""
    return PieceEncoder(model)


@cache
def _decoder(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def read_model(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """A model file's content; ``folder`` defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _replaced(rows: DataFrame, column: str, result: str, result_type: DataType, work) -> DataFrame:
    """``rows`` with ``work(encoder, values)`` of one column in a column of its own, worked out in tasks."""
    kept = [c for c in rows.columns if c.lower() != result.lower()]
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(f"`{column}`").alias("value"))
    schema = StructType([packed.schema["row"], StructField("value", result_type)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([part.column(0), work(part.column(1))], names=["row", "value"])

    return packed.mapInArrow(run, schema).select("row.*", F.col("value").alias(result))


def with_piece_ids(docs: DataFrame, model: bytes, text_column: str = "text", end_id: bool = True) -> DataFrame:
    """``docs`` with ``ids``, the piece ids of every text, ended by the end id.

    A null text is encoded as an empty one, which has the end id only.  All rows
    are kept, repeated ones too; an older column ``ids`` is replaced.
    """

    def encoded(texts: pa.Array) -> pa.Array:
        encoder = _encoder(model)
        end = np.array([encoder.processor.eos_id()] if end_id else [], np.int32)
        found = [part for text in texts for part in (encoder.encode(text.as_py() or ""), end)]
        ends = np.cumsum([0, *map(len, found)])[::2]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)))

    return _replaced(docs, text_column, "ids", ArrayType(IntegerType()), encoded)


def with_decoded_text(rows: DataFrame, model: bytes, ids_column: str = "ids") -> DataFrame:
    """``rows`` with ``decoded``, the text that the library reads from the ids.

    Null ids give an empty text.
    """

    def decoded(ids: pa.Array) -> pa.Array:
        processor = _decoder(model)
        return pa.array([processor.decode(one.as_py() or []) for one in ids], pa.string())

    return _replaced(rows, ids_column, "decoded", StringType(), decoded)
