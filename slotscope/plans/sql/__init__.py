"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file holds the body of one query over the stored tables,
registered as views under their table names.  Shared building blocks
(``class_rows``, ``exam_rows``, ``scheduled_rows``, ...) live in their own
files and are prepended as common table expressions when a body uses them.
The tests run these statements in DuckDB and compare with the Spark plans.
"""

from __future__ import annotations

import re
from importlib import resources

# Building blocks in dependency order: a later block may use earlier ones.
BLOCKS = ["class_rows", "exam_rows", "scheduled_rows", "typed_scheduled", "typed_weekdays"]


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text().strip()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def _uses(sql: str, name: str) -> bool:
    return re.search(rf"\b{name}\b", sql) is not None


# Second and last column of each report, as placed in the long result.
LONG_LAYOUT = {
    "course_utilization": ("course", "utilization"),
    "weekday_meetings": ("weekday", "n_meetings"),
    "top_time_slots": ("time_slot", "n_sections"),
    "buildings_at_capacity": ("building", "utilization"),
    "top_building_utilization": ("building", "utilization"),
    "courses_at_capacity": ("course", "utilization"),
    "top_course_enrollment": ("course", "enrollment"),
    "department_utilization": ("dept", "utilization"),
    "top_department_enrollment": ("dept", "enrollment"),
    "building_sections": ("building", "n_sections"),
    "building_students_served": ("building", "enrollment"),
    "department_sections": ("dept", "n_sections"),
    "online_sections": (None, "n_sections"),
    "seminar_sections": (None, "n_sections"),
    "department_enrollment": ("dept", "enrollment"),
    "top_building_enrollment": ("building", "enrollment"),
    "time_slot_sections": ("time_slot", "n_sections"),
    "building_exams": ("building", "n_exams"),
    "semester_exams": (None, "n_exams"),
    "department_exams": ("dept", "n_exams"),
}

CLASS_REPORTS = list(LONG_LAYOUT)[:17]


def _typed(body: str) -> str:
    """A class-report body rewritten to read the typed class table."""
    body = re.sub(r"\bscheduled_rows\b", "typed_scheduled", body)
    return re.sub(r"\bline_id\b", "row_id", body)


def long_statement(reports: list[str], typed: bool = False) -> str:
    """Several reports as one long ``(report, semester, dimension, value)``
    result: a UNION ALL of their bodies."""
    parts = []
    for name in reports:
        body = _strip_comments(_text(name))
        if typed:
            body = _typed(body)
        dimension, value = LONG_LAYOUT[name]
        dim = dimension if dimension else "CAST(NULL AS VARCHAR)"
        parts.append(
            f"SELECT '{name}' AS report, semester, {dim} AS dimension, "
            f"CAST({value} AS DOUBLE) AS value FROM (\n{body}\n)"
        )
    return "\nUNION ALL\n".join(parts)


# Streaming jobs end in the same rows as the batch query they keep current.
STREAM_OF = {
    "stream_ingest_class_schedule": "ingest_class_schedule",
    "stream_department_enrollment": "department_enrollment",
    "stream_building_sections": "building_sections",
    "stream_weekday_meetings": "weekday_meetings",
    "stream_semester_exams": "semester_exams",
    "stream_top_department_enrollment": "top_department_enrollment",
}

GENERATED = {
    "all_schedule_reports": lambda: long_statement(list(LONG_LAYOUT)),
    "stored_class_reports": lambda: long_statement(CLASS_REPORTS, typed=True),
}


def statement(name: str) -> str:
    """A complete DuckDB statement for query ``name``."""
    if name in STREAM_OF:
        return statement(STREAM_OF[name])
    body = GENERATED[name]() if name in GENERATED else _strip_comments(_text(name))
    needed: set[str] = set()
    frontier = [body]
    while frontier:
        text = frontier.pop()
        for block in BLOCKS:
            if block not in needed and _uses(text, block):
                needed.add(block)
                frontier.append(_text(block))
    ordered = [b for b in BLOCKS if b in needed]
    if not ordered:
        return body
    ctes = ",\n".join(f"{b} AS (\n{_strip_comments(_text(b))}\n)" for b in ordered)
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    """Names of all queries with reference SQL."""
    names = list(GENERATED) + list(STREAM_OF)
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            stem = entry.name[:-4]
            if stem not in BLOCKS:
                names.append(stem)
    return sorted(names)
