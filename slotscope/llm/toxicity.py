"""Toxicity scores from a lexicon matched with tolerance for misspelling.

The lexicon is learned from labelled documents: terms seen in many distinct
contexts, nearly all of them in toxic texts.  A trie of its terms is
intersected with a Levenshtein automaton; the product is made deterministic
step by step and remembered, so a word costs one lookup per letter.

Every term counts by how much more often than usual the labelled documents
that hold it are toxic.  A misspelling counts nearly as much as its term, also
when no labelled document has it; only a spelling that labelled clean documents
use, and so is a word of its own, counts less.  A match inside quotation marks
counts less, one with further matches close by counts in full.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotscope.session import materialize

TRAINING_ROWS = 20_000  # labelled documents to learn from, at most; they bound the lexicon too
QUOTED_WEIGHT = 0.4
MISSPELLED_WEIGHT = 0.8
DOUBT = 8  # clean documents assumed besides those with a term, when its misspellings are weighed
CONTEXT_WORDS = 8
QUOTED_WORDS = 60  # longer stretches between two marks, or ones over a line's end, are no quotation
_TOKENS = re.compile(r"\w+|[\"“”„«»\n\r]")
_MARKS = frozenset("\"“”„«»")
_CACHED_WORDS = 500_000


def allowed_edits(term: str) -> int:
    """Misspellings tolerated in a term: none in short ones, else one letter."""
    return int(len(term) >= 5)


class MisspellingMatcher:
    """Finds the lexicon term nearest to a word within its allowed edits."""

    def __init__(self, terms: list[str]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        self.edits = [0]  # most edits allowed by any term below a node
        for term in terms:
            node = 0
            self.edits[0] = max(self.edits[0], allowed_edits(term))
            for letter in term:
                node = self.children[node].setdefault(letter, len(self.term))
                if node == len(self.term):
                    self.children.append({})
                    self.term.append(None)
                    self.edits.append(0)
                self.edits[node] = max(self.edits[node], allowed_edits(term))
            self.term[node] = term
        self.start = self._closed({0: 0})
        self.steps: dict[tuple[frozenset, str], frozenset] = {}
        self.accepted: dict[frozenset, tuple[str, int] | None] = {}
        self.known: dict[str, tuple[str, int] | None] = {}

    def _closed(self, state: dict[int, int]) -> frozenset:
        """Add the nodes reached by leaving out letters of a term."""
        todo = list(state)
        while todo:
            node = todo.pop()
            for child in self.children[node].values():
                edits = state[node] + 1
                if edits <= self.edits[child] and edits < state.get(child, 99):
                    state[child] = edits
                    todo.append(child)
        return frozenset(state.items())

    def _step(self, state: frozenset, letter: str) -> frozenset:
        after: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits <= self.edits[node] and edits < after.get(node, 99):
                after[node] = edits

        for node, edits in state:
            reach(node, edits + 1)
            for own, child in self.children[node].items():
                reach(child, edits + (own != letter))
        return self._closed(after)

    def _accept(self, state: frozenset) -> tuple[str, int] | None:
        ends = [(edits, self.term[node]) for node, edits in state if self.term[node]]
        ends = [(edits, term) for edits, term in ends if edits <= allowed_edits(term)]
        return min(ends)[::-1] if ends else None

    def match(self, word: str) -> tuple[str, int] | None:
        """``(term, edits)`` or None."""
        if word in self.known:
            return self.known[word]
        state = self.start
        for letter in word:
            key = (state, letter)
            if key not in self.steps:
                self.steps[key] = self._step(state, letter)
            state = self.steps[key]
            if not state:
                break
        if state not in self.accepted:
            self.accepted[state] = self._accept(state)
        if len(self.known) >= _CACHED_WORDS:
            self.known.clear()
        self.known[word] = self.accepted[state]
        return self.accepted[state]

    def matches(self, text: str) -> list[tuple[int, str, str, bool]]:
        """Position, word, its term and whether it stands in quotation marks.

        A mark without a second one close by, as in ``5"``, quotes nothing.
        """
        found, known = [], self.known
        opened, first = None, 0  # place of the last open mark, and the first match behind it
        for at, token in enumerate(_TOKENS.findall(text.lower())):
            match = known[token] if token in known else self.match(token)
            if match:
                found.append((at, token, match[0], False))
            elif token in _MARKS:
                if opened is not None and at - opened <= QUOTED_WORDS:
                    found[first:] = [(*one[:3], True) for one in found[first:]]
                    opened = None
                else:
                    opened, first = at, len(found)
            elif token in "\n\r":
                opened = None
        return found


def text_score(found: list[tuple[int, str, str, bool]], weights: Mapping[str, float]) -> float:
    """Probability that at least one match is abuse, weighing its context.

    ``weights`` has the terms, and misspellings under their term with a ``~``
    or, where they differ from it, under their own spelling.
    """
    innocent = 1.0
    for k, (at, word, term, quoted) in enumerate(found):
        near = (k > 0 and at - found[k - 1][0] <= CONTEXT_WORDS) or (
            k + 1 < len(found) and found[k + 1][0] - at <= CONTEXT_WORDS
        )
        context = QUOTED_WEIGHT if quoted else 1.0 if near else 0.9
        weight = weights[word] if word in weights else weights.get(f"~{term}", 0.0)
        innocent *= 1 - context * weight
    return 1 - innocent


def learned_lexicon(labelled: DataFrame) -> list[str]:
    """Terms of toxic texts, from rows of ``text, toxic``.

    Occurrences are counted by distinct next word, so that copies of one text
    do not make its words terms.  A term's share of toxic contexts must be
    above one half with two standard errors to spare.
    """
    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}_]+"), "")
    contexts = (
        labelled.where("text is not null")
        .select("toxic", words.alias("word"))
        .select("toxic", "word", F.slice("word", 2, 1 << 30).alias("next"))
        .select("toxic", F.explode(F.arrays_zip("word", "next")).alias("pair"))
        .groupBy("pair.word", F.xxhash64("pair.next"))
        .agg(F.min("toxic").alias("toxic"))
    )
    share, n = F.avg("toxic"), F.count(F.lit(1))
    lower = (share + 2 / n - 2 * F.sqrt(share * (1 - share) / n + 1 / (n * n))) / (1 + 4 / n)
    terms = (
        contexts.groupBy("word")
        .agg(lower.alias("lower"))
        .where("lower >= 0.5 and length(word) >= 3")
    )
    return sorted(row["word"] for row in terms.select("word").collect())


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.3
) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``.

    ``labels`` has the id column and ``toxic`` (0 or 1); at most
    ``TRAINING_ROWS`` of its rows are used, picked by a hash of the id.  Null and empty texts score 0, as does everything when there are
    no toxic labels.  Repeated rows are scored each.
    """
    chosen = (
        labels.select(id_column, F.col("toxic").cast("double").alias("toxic"))
        .where(F.col(id_column).isNotNull() & F.col("toxic").isNotNull())
        .orderBy(F.xxhash64(id_column), "toxic")
        .limit(TRAINING_ROWS)
    )
    texts = docs.select(id_column, F.col(text_column).alias("text")).where("text is not null")
    sample = materialize(texts.join(F.broadcast(chosen), id_column).select("text", "toxic"), "toxicity-sample")
    terms = learned_lexicon(sample)
    seen = sample.mapInArrow(_evidence_task(terms), "word string, term string, toxic double")
    evidence = seen.groupBy("word", "term").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).collect()
    usual = sample.agg(F.avg("toxic")).first()[0] or 0.0
    weights = spelling_weights([tuple(r) for r in evidence], usual)
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_score_task(terms, weights), f"doc_id {id_type}, score double").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def spelling_weights(evidence: list[tuple[str, str, float, int]], usual: float) -> dict[str, float]:
    """Weights of terms, of their misspellings, and of ordinary words close to them.

    ``evidence`` has a word, its term, and how many toxic documents and how
    many in all hold the word.  Where few documents establish a term, or clean
    ones use many words close to it, a new word close to it is mostly a word of its
    own, so it counts less.  What is expected of
    a misspelling counts as half a document of it: one clean one is a strong doubt.
    """
    weights: dict[str, float] = {}
    around: dict[str, list[float]] = {}  # toxic and all documents with a term or a word close to it
    for _, term, toxic, n in evidence:
        total = around.setdefault(term, [0.0, DOUBT])
        total[0] += toxic
        total[1] += n
    expected: dict[str, float] = {}
    for word, term, toxic, n in evidence:
        if word == term:
            weights[term] = _lift(toxic / (n + 1), usual)
            expected[term] = around[term][0] / around[term][1]
            weights[f"~{term}"] = MISSPELLED_WEIGHT * _lift(expected[term], usual)
    for word, term, toxic, n in evidence:
        if word != term and term in expected and toxic < n:
            own = _lift((toxic + expected[term] / 2) / (n + 2), usual)
            weights[word] = min(own, weights[f"~{term}"])
    return weights


def _lift(share: float, usual: float) -> float:
    """What a match adds to the usual share of toxic documents, from 0 to 1."""
    return max(0.0, share - usual) / (1 - usual) if usual < 1 else 1.0


def _evidence_task(terms: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = MisspellingMatcher(terms)
        for batch in batches:
            rows = [
                (word, term, toxic)
                for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                for word, term in sorted({(word, term) for _, word, term, _ in matcher.matches(text)})
            ]
            columns = list(zip(*rows)) or [(), (), ()]
            types = [pa.string(), pa.string(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=["word", "term", "toxic"]
            )

    return run


def _score_task(terms: list[str], weights: Mapping[str, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = MisspellingMatcher(terms)
        for batch in batches:
            scores = [text_score(matcher.matches(text.as_py() or ""), weights) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return run


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
