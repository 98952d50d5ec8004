"""Conversations as training text with a loss mask.

A conversation becomes one string of messages::

    <|start|>role<|text|>first text<|next|>second text<|end|>

Adjacent turns of one role share a message, with ``<|next|>`` between their
texts.  Control strings inside roles and texts are escaped reversibly: every
backslash is doubled, then ``<|`` becomes ``<\\|``, so ``<|`` only occurs in
the template's own marks.  The loss mask lists the stretches of the string, as
byte offsets of its UTF-8 form, that hold assistant text; marks are never in it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"
BLOCK = 256


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, also where ``use`` reads it for every element."""
    return F.transform(F.array(value), use)[0]


def _messages(turns: Column) -> Column:
    """Sorted turns as an array of messages: each the turns of one role that follow one another."""
    changes = F.filter(
        F.sequence(F.lit(0), F.size(turns) - 1),
        lambda i: (i == 0) | (turns[i]["role"] != F.get(turns, i - 1)["role"]),
    )
    ends = lambda starts: F.concat(F.slice(starts, 2, F.size(starts)), F.array(F.size(turns)))
    return _bound(changes, lambda starts: F.zip_with(starts, ends(starts), lambda i, end: F.slice(turns, i + 1, end - i)))


def _pieces(message: Column, trained_role: str) -> Column:
    """Each text of a message with the marks around it."""
    return F.transform(
        message,
        lambda turn, i: F.struct(
            F.when(i == 0, F.concat(F.lit(START), escaped(turn["role"]), F.lit(TEXT))).otherwise(F.lit(NEXT)).alias("head"),
            escaped(turn["text"]).alias("body"),
            F.when(i == F.size(message) - 1, F.lit(END)).otherwise(F.lit("")).alias("tail"),
            (turn["role"] == trained_role).alias("trained"),
        ),
    )


def _totals_before(lengths: Column, first: Column) -> Column:
    """For every entry ``first`` plus the sum of the entries before it."""
    start = F.struct(first.alias("total"), F.array().cast("array<bigint>").alias("before"))
    step = lambda done, length: F.struct(
        (done["total"] + length).alias("total"), F.array_append(done["before"], done["total"]).alias("before")
    )
    return F.aggregate(lengths, start, step)["before"]


def _offsets(lengths: Column) -> Column:
    """Where each of the stretches of these lengths starts.

    An aggregation copies its array at every step, so lengths are added up
    in blocks: a conversation of a million turns takes few copies an entry.
    """
    count = F.ceil(F.size(lengths) / BLOCK).cast("int")
    cut = F.transform(F.sequence(F.lit(1), count), lambda n: F.slice(lengths, (n - 1) * BLOCK + 1, BLOCK))
    zero = F.lit(0).cast("long")
    sums = lambda blocks: F.transform(blocks, lambda block: F.aggregate(block, zero, lambda total, length: total + length))
    return _bound(cut, lambda blocks: F.flatten(F.zip_with(blocks, _totals_before(sums(blocks), zero), _totals_before)))


def formatted_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``conv_id, formatted, loss_spans`` from rows of ``conv_id, turn, role, text``.

    ``loss_spans`` is an array of ``start, length`` in bytes, in order.  Turns
    are ordered by ``turn``, then role and text; repeated rows are turns of
    their own.  Null texts and roles are empty; turns without a number come
    first; rows without a ``conv_id`` form one conversation.
    """
    turn = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    pieces = lambda messages: F.flatten(F.transform(messages, lambda message: _pieces(message, trained_role)))
    length = lambda *parts: sum((F.octet_length(part) for part in parts), F.lit(0).cast("long"))
    span = lambda piece, start: F.struct(
        (start + length(piece["head"])).alias("start"), F.when(piece["trained"], length(piece["body"])).alias("length")
    )
    lengths = F.transform("pieces", lambda p: length(p["head"], p["body"], p["tail"]))
    return (
        turns.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
        .select("conv_id", _bound(F.col("turns"), lambda rows: pieces(_messages(rows))).alias("pieces"))
        .select(
            "conv_id",
            F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], p["tail"])), "").alias("formatted"),
            F.filter(F.zip_with("pieces", _bound(lengths, _offsets), span), lambda s: s["length"].isNotNull()).alias("loss_spans"),
        )
    )


def parsed_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role, text``."""
    messages = F.filter(F.split(formatted, r"<\|end\|>"), lambda m: m != "")

    def turns(message: Column) -> Column:
        head = F.split(message, r"<\|text\|>", 2)
        role = unescaped(F.substr(head[0], F.lit(len(START) + 1)))
        return F.transform(
            F.split(head[1], r"<\|next\|>"), lambda text: F.struct(role.alias("role"), unescaped(text).alias("text"))
        )

    return F.flatten(F.transform(messages, turns))


def masked_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    data = formatted.cast("binary")
    cut = lambda d: F.transform(
        loss_spans, lambda s: unescaped(F.substring(d, s["start"].cast("int") + 1, s["length"].cast("int")).cast("string"))
    )
    return F.array_join(F.transform(F.array(data), cut)[0], "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of the turns and of the trained text, read back from the output."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        formatted.withColumn("turns", parsed_turns(F.col("formatted")))
        .withColumn("loss", masked_text(F.col("formatted"), F.col("loss_spans")))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.char_length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.char_length("formatted").cast("long").alias("formatted_chars"),
        )
    )
