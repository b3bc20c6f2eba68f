"""Repair of damaged conversations at the least cost.

A sound conversation is an optional system message, then user and assistant in
turn, the assistant last. Rows can be kept, given the other role or deleted, and
empty messages inserted. A depth-first search over these edits, on a stack of its
own, takes the most promising edit first: the one with the least cost so far plus
a lower bound for the rest. Prefixes that reach a place at no less cost than an
earlier one, and those that cannot beat the best repair found, are dropped. Among
repairs of equal cost the one whose edits spell the smallest word wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: Initials of two roles that may follow each other.
LEGAL = {"su", "ua", "au"}
#: What may stand next, by the last role ("" at the start), and where it must end.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = {"", "a"}
ROLES = {"u": "user", "a": "assistant"}

NOT_BLANK = re.compile(r"[^\x20\x09-\x0D]")
CUT_OFF = re.compile(r"[^\x20\x09-\x0D.!?][\x20\x09-\x0D]*\Z")

RESULT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired string")


def edits(row: tuple[str, str], last: str) -> Iterator[tuple[int, str, str]]:
    """Cost, initial and new last role of every edit that uses up a row, given as initial and fault."""
    initial, fault = row
    yield DELETE, "D", last
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        if initial and initial in NEXT[last]:
            yield extra, "K", initial
        yield RELABEL + extra, "R", NEXT[last][-1]


def remaining_costs(rows: tuple[tuple[str, str], ...]) -> list[dict[str, float]]:
    """For every place and last role, a cost below which the rest cannot be repaired."""
    ahead = {last: 0.0 if last in ENDS else float("inf") for last in NEXT}
    costs = []
    for row in (None, *reversed(rows)):
        if row is not None:
            ahead = {last: min(cost + ahead[then] for cost, _, then in edits(row, last)) for last in NEXT}
        once = {last: min(ahead[last], INSERT + ahead[NEXT[last][-1]]) for last in NEXT}
        ahead = {last: min(ahead[last], INSERT + once[NEXT[last][-1]]) for last in NEXT}
        costs.append(ahead)
    return costs[::-1]


@lru_cache(1 << 14)
def cheapest_edits(rows: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """The least cost and the initials of the edits, for rows given as role initial and fault."""
    bounds = remaining_costs(rows)
    best, audit = float("inf"), ""
    reached: dict[tuple[int, str], int] = {}
    path: list[str] = []
    stack = [(0, 0, "", 0, "")]  # cost, rows used up, last role, edits before this one, this one
    while stack:
        cost, at, last, depth, edit = stack.pop()
        if cost + bounds[at][last] >= best or reached.get((at, last), float("inf")) <= cost:
            continue
        reached[at, last] = cost
        path[depth:] = [edit]
        if at == len(rows) and last in ENDS:
            best, audit = cost, "".join(path)
            continue
        choices = [(INSERT, "I", NEXT[last][-1], at)]
        if at < len(rows):
            choices += [(*choice, at + 1) for choice in edits(rows[at], last)]
        found = [(cost + c + bounds[then_at][then], e, cost + c, then_at, then) for c, e, then, then_at in choices]
        # The last one pushed is looked at first: the most promising, then the one with the smaller initial.
        stack += [(c, then_at, then, depth + 1, e) for _, e, c, then_at, then in sorted(found, reverse=True)]
    return int(best), audit


def repair(rows: list[tuple[int | None, str, str]]) -> tuple:
    """The values of ``RESULT`` for a conversation's turns, roles and texts in order."""
    seen, faults = set(), []
    for _, role, text in rows:
        if not NOT_BLANK.search(text):
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append("truncated" if CUT_OFF.search(text) else "")
        seen.add((role, text))
    initials = [role[:1] for _, role, _ in rows]
    turns = {turn for turn, _, _ in rows if turn is not None}
    cost, audit = cheapest_edits(tuple(zip(initials, faults)))
    repaired, last, left = [], "", iter(rows)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)[1:]
        if edit != "D":
            role = role if edit == "K" else ROLES[NEXT[last][-1]]
            last = role[0]
            repaired.append(f"{role}:{text}")
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])), cost, audit, "\n".join(repaired))


def repair_conversations(rows: DataFrame, all_ids: DataFrame | None = None) -> DataFrame:
    """Faults and the cheapest repair of every conversation in ``rows`` (``conv_id, turn, role, text``).

    Rows are taken by turn, missing turns first; those of one turn by role and text.
    A missing role or text counts as one space, and rows without ``conv_id`` are one
    conversation. ``all_ids`` adds conversations without rows, which need no repair.
    Other columns are ignored; empty tables give no rows. A row's first fault counts:

    * ``blank``: no character but white space; ``duplicate``: role and text came before;
    * ``truncated``: the last character but white space ends no sentence.

    Also returned are ``gaps`` (turns missing between the first and the last), ``illegal``
    (neighbours whose roles may not follow each other), the ``cost``, the ``audit`` (initials
    of Keep, Rerole, Delete, Insert) and the ``repaired`` lines. Rows are streamed in
    order, so a task holds one conversation at a time.
    """
    space = F.lit(" ")
    given = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"),
                        F.coalesce("text", space).alias("text"), F.lit(True).alias("is_row"))
    if all_ids is not None:
        given = given.unionByName(all_ids.select("conv_id").distinct().withColumn("is_row", F.lit(False)), allowMissingColumns=True)
    ordered = given.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    kind = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {RESULT}"

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found = ((conversation, *repair([row[1:4] for row in its_rows if row[4]]))
                 for conversation, its_rows in groupby(stream, itemgetter(0)))
        while part := list(islice(found, 1000)):
            types = [ids, *[pa.int64()] * 6, pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names=names)

    ids = pa.string() if rows.schema["conv_id"].dataType.simpleString() == "string" else pa.int64()
    names = ["conv_id", *(field.split()[0] for field in RESULT.split(", "))]
    ordered = ordered.withColumn("conv_id", F.col("conv_id").cast("string" if ids == pa.string() else "long"))
    return ordered.mapInArrow(repaired, kind.replace(" int,", " long,", 1))
