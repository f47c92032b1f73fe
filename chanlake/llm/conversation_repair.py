"""Least repairs that give a conversation its proper order of roles.

A sound conversation is empty, or an optional system turn followed by pairs of a
user's and an assistant's turn. The repair grammar has one symbol for every pair of
roles (p, q): spans of turns whose repair leads from a last role p to a last role q.
Its rules are in Chomsky normal form: (p, q) is (p, r) followed by (r, q). A turn is
kept, given another role or deleted; between turns, any number may be inserted,
which the cell of each single turn already allows for.

Cells hold the least (cost, audit) for each symbol, the audit being the initials
of the edits. They are combined bottom-up, for spans of 1, 2, 4, ... turns. These
rules give the same minimum wherever a span is cut, so one cut per span is enough,
and the work grows in proportion to the conversation, but for its logarithm.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

Cells = dict[tuple[str, str], tuple[int, str]]

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}  # last role, role: last role then
PAIRS = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
SPACE = " \t\n\x0b\x0c\r"
MEMORY_BYTES = 16 << 20
REPAIRS = "turn long, role_before string, fault string, edit string, cost int, role string, text string"
SUMMARY = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def combine(left: Cells, right: Cells) -> Cells:
    """Cells of two neighbouring spans as one."""
    out: Cells = {}
    for (p, r), (cost, audit) in left.items():
        for (start, q), (more, rest) in right.items():
            if start == r and ((p, q) not in out or (cost + more, audit + rest) < out[p, q]):
                out[p, q] = cost + more, audit + rest
    return out


@lru_cache(maxsize=1)
def _insertions() -> Cells:
    """No turn at all, or as many inserted ones as lead from one role to another."""
    none = {(p, p): (0, "") for p in ("", "s", "u", "a")}
    one = none | {(p, q): (COSTS[INSERT], INSERT) for (p, role), q in NEXT.items() if role in ROLES}
    return combine(one, one)


def _turn_cells(initial: str, fault: str) -> Cells:
    cells = {(p, p): (COSTS[DELETE], DELETE) for p in ("", "s", "u", "a")}
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for (p, role), q in NEXT.items():
            if role == initial:
                cells[p, q] = extra + COSTS[KEEP], KEEP
            elif role in ROLES:
                cells[p, q] = min(cells.get((p, q), (99, "")), (extra + COSTS[REROLE], REROLE))
    return combine(combine(_insertions(), cells), _insertions())


@lru_cache(maxsize=20_000)
def _short_span(turns: tuple[tuple[str, str], ...]) -> Cells:
    return _turn_cells(*turns[0]) if len(turns) == 1 else combine(_short_span(turns[: len(turns) // 2]), _short_span(turns[len(turns) // 2 :]))


def least_repair(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The least cost and, of equal ones, the least audit for turns given by role initial and fault."""
    spans = [_short_span(tuple(turns[i : i + 8])) for i in range(0, len(turns), 8)] or [_insertions()]
    while len(spans) > 1:
        spans = [combine(*spans[i : i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return min(spans[0][end] for end in (("", ""), ("", "a")) if end in spans[0])


def fault_of(text: str | None, seen: bool) -> str | None:
    """A turn's first fault."""
    said = (text or "").strip(SPACE)
    if not said:
        return BLANK
    return DUPLICATE if seen else TRUNCATED if said[-1] not in ".!?" else None


def apply_audit(turns: Iterable[tuple], audit: str) -> Iterator[tuple]:
    """Rows of ``REPAIRS`` for turns (turn, role, text, fault); inserted ones have no turn and an empty text."""
    last, turns = "", iter(turns)
    for edit in audit:
        turn, role, text, fault = (None, None, "", None) if edit == INSERT else next(turns)
        cost = COSTS[edit] + (TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0)
        new = None
        if edit != DELETE:
            initial = role[0] if edit == KEEP else "a" if last == "u" else "u"
            new, last = role if edit == KEEP else ROLES[initial], NEXT[last, initial]
        yield turn, role, fault, edit, cost, new, text


def _batches(rows: Iterable[tuple], schema: T.StructType) -> Iterator[pa.RecordBatch]:
    arrow, rows = to_arrow_schema(schema), iter(rows)
    while block := list(islice(rows, 1000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*block, strict=True), arrow.types, strict=True)], schema=arrow)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each conversation's id and its rows without the id, as they come."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for conv_id, group in groupby(rows, key=itemgetter(0)):
        yield conv_id, (row[1:] for row in group)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per edit of ``turns`` (conv_id, turn, role, text), in order.

    ``edit`` is K for a turn kept, R for one given another ``role``, D for one
    deleted and I for one inserted with an empty text; ``role_before`` and
    ``fault`` are those of the turn found. A turn is ``blank`` without a character
    other than white space, a ``duplicate`` if its role and text came earlier, and
    ``truncated`` if it ends in none of ``.!?``; the first of these counts. Blank and
    duplicate turns are deleted. Of the cheapest repairs, the one whose edits'
    initials are least in order is made.

    Turns go by ``turn``, null ones first, equal ones by role and text. Null roles
    fit nowhere, null texts are blank, rows with a null id form one conversation,
    and other columns are left out. No turns, no rows.

    The order of its turns ties a conversation to one task. Its texts wait in a
    file beyond ``MEMORY_BYTES``; only its edits, a few bytes a turn, stay in memory.
    """
    rows = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.withColumn("seen", F.row_number().over(earlier) > 1).sortWithinPartitions("conv_id", "turn", "role", "text")
    schema = T.StructType([turns.schema["conv_id"], *T._parse_datatype_string(REPAIRS).fields])

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, group in _conversations(batches):
            with SpooledTemporaryFile(MEMORY_BYTES) as held:
                symbols = []
                for turn, role, text, seen in group:
                    fault = fault_of(text, seen)
                    symbols.append(((role or "-")[0], fault))
                    pickle.dump((turn, role, text, fault), held)
                held.seek(0)
                _, audit = least_repair(symbols)
                for row in apply_audit((pickle.load(held) for _ in symbols), audit):
                    yield conv_id, *row

    return rows.mapInArrow(lambda batches: _batches(repaired(batches), schema), schema)


def summarise_repairs(repairs: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``, read from its edits.

    ``gaps`` counts numbers missing between the least and the greatest turn;
    ``blank``, ``duplicate`` and ``truncated`` the faults; ``illegal`` the
    neighbours whose roles may not follow each other; ``cost`` and ``audit`` are
    the repair's. ``repaired_sha256`` covers the repaired conversation, a line
    ``role:text`` per turn. Relies on the order in which the edits come, so apply it
    to that result as it is.
    """
    schema = T.StructType([repairs.schema["conv_id"], *T._parse_datatype_string(SUMMARY).fields])

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, edits in _conversations(batches):
            faults, audit, text, between = dict.fromkeys((None, BLANK, DUPLICATE, TRUNCATED), 0), [], hashlib.sha256(), b""
            illegal = total = distinct = 0
            first = latest = before = None
            for turn, role_before, fault, edit, cost, role, said in edits:
                audit.append(edit)
                total += cost
                if edit != INSERT:
                    faults[fault] += 1
                    initial = (role_before or "")[:1]
                    illegal += before is not None and before + initial not in PAIRS
                    before = initial
                    if turn is not None and turn != latest:
                        first, latest, distinct = turn if first is None else first, turn, distinct + 1
                if edit != DELETE:
                    text.update(between + f"{role}:{said}".encode())
                    between = b"\n"
            gaps = 0 if first is None else latest - first + 1 - distinct
            yield conv_id, gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, total, "".join(audit), text.hexdigest()

    return repairs.select("conv_id", *[f.name for f in T._parse_datatype_string(REPAIRS)]).mapInArrow(lambda b: _batches(summaries(b), schema), schema)
