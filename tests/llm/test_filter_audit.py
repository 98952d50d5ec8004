"""The filter audit against filters applied one after another.  All texts are made up."""

from __future__ import annotations

import random
from itertools import permutations

from slotscope.llm.filter_audit import STEPS, filter_interactions

LABELS = "doc_id long, quality int, toxic int"


def _failures(text: str, doc_id: int | None, ids_of_text: dict[str, list[int]]) -> str:
    for blank in "\t\n\v\f\r":
        text = text.replace(blank, " ")
    words = [w for w in text.split(" ") if w]
    capitals = sum("A" <= c <= "Z" for c in text)
    failed = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * capitals > 2 * len(text),
        "D": any(c in text for c in "#$%&*|"),
    }
    return "".join(f for f, bad in failed.items() if bad)


def _applied(docs, labels):
    """Rows as the audit returns them, by removing documents step by step."""
    ids_of_text: dict[str, list[int]] = {}
    for doc_id, _, text in docs:
        if doc_id is not None:
            ids_of_text.setdefault(text or "", []).append(doc_id)
    parts: dict[str, list] = {}
    for doc_id, source, text in docs:
        fails = set(_failures(text or "", doc_id, ids_of_text))
        if doc_id is not None and min(ids_of_text[text or ""]) < doc_id:
            fails.add("E")
        marks = [m for m in labels if m[0] == doc_id and doc_id is not None]
        parts.setdefault(source or "", []).append((fails, any(m[1] == 1 for m in marks), any(m[2] == 1 for m in marks)))
    rows = set()
    for part, own in parts.items():
        steps, shapley = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                shapley[name] += len(gone)
                fails = sum(name in d[0] for d in own)
                alone = sum(d[0] == {name} for d in own)
                steps.append((part, "".join(order), step, len(left), len(gone), fails - len(gone), alone, sum(d[1] for d in gone), sum(d[2] for d in gone)))
        rows |= {(*row, shapley[row[1][row[2] - 1]]) for row in steps}
    return rows


def test_audit_equals_filters_applied_in_every_order(spark):
    rng = random.Random(11)
    docs = [(900, None, None), (901, None, ""), (902, "", " \t"), (903, "a", "x"), (None, "a", "x"), (None, None, None), (899, "b", "x")]
    for i in range(300):
        size, words = rng.choice([20, 199, 200, 300]), rng.choice([15, 2000])
        text = rng.choice([" ", "\n", "\v \t"]).join(f"w{rng.randrange(words)}" for _ in range(size))
        text += rng.choice(["", "", "#", "é" * 40 + "A" * 50])
        docs.append((i, rng.choice(["a", "a", "b", "c"]), docs[-1][2] if rng.random() < 0.3 else text))
    docs += [(5, "a", docs[12][2]), (5, "b", docs[12][2]), (905, "long", "Long " * 200_000)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 300, 2)] + [(4, 1, 1), (4, 0, 0), (None, 1, 1)]
    frame = spark.createDataFrame(docs, "doc_id long, source string, text string")
    # Columns with names that the audit uses itself.
    frame = frame.selectExpr("*", "1 AS mask", "2 AS n", "3 AS `a.b`", "4 AS good")
    got = filter_interactions(frame, spark.createDataFrame(labels, LABELS)).collect()
    assert {tuple(r) for r in got} == _applied(docs, labels)
    assert len(got) == 600 * len({r["part"] for r in got})


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    got = filter_interactions(docs, spark.createDataFrame([], LABELS))
    assert got.count() == 0 and len(got.columns) == len(STEPS.split(", "))
