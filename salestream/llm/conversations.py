"""Repair of conversations whose turns were lost, emptied, cut, repeated or mislabelled.

A sound conversation is an optional system turn followed by pairs of a user's and an assistant's
turn. Four edits lead there: Keep a turn (free), Rerole it to user or assistant (2), Delete it (3)
and Insert an empty turn (2). Blank and repeated turns must go, and a cut turn that stays costs 1.

One integer weighs a whole list of edits. Written in base 8, its high digits are the cost, and one
digit for each edit follows, the first edit first, with zeros at the end. The smallest integer is
therefore the cheapest repair, and among equally cheap ones the first in alphabetical order.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACES = " \t\n\x0b\x0c\r"
#: Edits and their digits, both in alphabetical order. No edit, 0, comes before all others.
TO_DIGITS, TO_LETTERS = str.maketrans("DIKR", "1234"), str.maketrans("1234", "DIKR")
#: Edits that all open repairs share are settled after this many turns.
SETTLE_EVERY = 128

#: What the last turn of the repaired part is, and what may follow it.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(NOTHING, "s"): SYSTEM, **{(state, "u"): USER for state in (NOTHING, SYSTEM, ASSISTANT)}, (USER, "a"): ASSISTANT}


def new_turn(state: int) -> int:
    """The only turn that an inserted or relabelled one can be after ``state``."""
    return ASSISTANT if state == USER else USER


def cheapest_edits(turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, int]]:
    """The edits that repair a conversation, in pieces, each with the cost up to its last turn.

    ``turns`` gives each turn's first letter of the role and its fault (see :func:`find_fault`).
    For each state the smallest integer that leads there is kept. Edits that these few have in
    common are final: they are given out and leave the integers, which so stay short however
    long the conversation is. The last piece has the cost of the whole repair.
    """
    best, width, turns = {NOTHING: (0, 0)}, 0, iter(turns)

    def step(edges: Iterable[tuple[int, int, str, int]]) -> dict[int, tuple[int, int]]:
        found: dict[int, tuple[int, int]] = {}
        for start, end, digit, cost in edges:
            weight, edits = best[start]
            weight += (cost << 3 * width) + (int(digit) << 3 * (width - 1 - edits))
            if end not in found or weight < found[end][0]:
                found[end] = weight, edits + 1
        return found

    def insert() -> dict[int, tuple[int, int]]:
        # Two new turns in a row never pay: what follows them could as well follow what precedes them.
        added = step((state, new_turn(state), "2", 2) for state in best)
        return {state: min(way[state] for way in (best, added) if state in way) for state in best.keys() | added.keys()}

    def listed(weight: int, edits: int) -> str:
        return f"{weight & (1 << 3 * width) - 1:0{width}o}"[:edits] if edits else ""

    while part := [turn for _, turn in zip(range(SETTLE_EVERY), turns)]:
        open_edits = {state: listed(*way) for state, way in best.items()}
        done = len(commonprefix(list(open_edits.values())))
        if done:
            yield next(iter(open_edits.values()))[:done].translate(TO_LETTERS), min(w for w, _ in best.values()) >> 3 * width
        wider = max(map(len, open_edits.values())) - done + 2 * len(part) + 1
        best = {
            state: ((weight >> 3 * width << 3 * wider) + int(open_edits[state][done:].ljust(wider, "0"), 8), edits - done)
            for state, (weight, edits) in best.items()
        }
        width = wider
        for initial, fault in part:
            best = insert()
            edges = [(state, state, "1", 3) for state in best]
            if fault not in ("blank", "duplicate"):
                cut = int(fault == "truncated")
                edges += [(state, FOLLOWS[state, initial], "3", cut) for state in best if (state, initial) in FOLLOWS]
                edges += [(state, new_turn(state), "4", 2 + cut) for state in best]
            best = step(edges)
    if width:
        best = insert()
    weight, edits = min(best[state] for state in (NOTHING, ASSISTANT) if state in best)
    yield listed(weight, edits).translate(TO_LETTERS), weight >> 3 * width


def find_fault(role: str, text: str, seen: set[bytes]) -> str:
    """What is wrong with a turn: blank, duplicate (of a turn in ``seen``), truncated, or nothing."""
    words = text.strip(SPACES)
    mark = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
    repeated = mark in seen
    seen.add(mark)
    return "blank" if not words else "duplicate" if repeated else "truncated" if words[-1] not in ".!?" else ""


def repair(turns: Iterable[tuple[str, str]], report: dict) -> Iterator[tuple[str, str, str]]:
    """Each edit of one conversation with the role and text that it leaves, in order.

    ``turns`` gives (role, text). Faults and the cost are counted in ``report``. A text is held
    only until its edit is settled.
    """
    waiting: deque[tuple[str, str]] = deque()
    seen: set[bytes] = set()
    report.update(blank=0, duplicate=0, truncated=0, illegal=0, cost=0)

    def judged() -> Iterator[tuple[str, str]]:
        before = None
        for role, text in turns:
            waiting.append((role, text))
            fault = find_fault(role, text, seen)
            if fault:
                report[fault] += 1
            if before is not None and before + role[:1] not in ("su", "ua", "au"):
                report["illegal"] += 1
            before = role[:1]
            yield before, fault

    state = NOTHING
    for edits, report["cost"] in cheapest_edits(judged()):
        for edit in edits:
            role, text = ("", "") if edit == "I" else waiting.popleft()
            if edit in "IR":
                state = new_turn(state)
                role = "assistant" if state == ASSISTANT else "user"
            elif edit == "K":
                state = FOLLOWS[state, role[:1]]
            yield edit, role, text


def by_conversation(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Rows that arrive sorted by conversation, as (conversation, its rows)."""
    rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
    return groupby(rows, key=lambda row: row[0])


def in_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := [row for _, row in zip(range(size), rows)]:
        yield pa.RecordBatch.from_arrays([pa.array(c, field.type) for c, field in zip(zip(*part), schema)], schema=schema)


def sorted_turns(turns: DataFrame) -> DataFrame:
    """Each conversation's turns together and in order; those without a number come first."""
    filled = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    slim = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *filled)
    return slim.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """All edits as rows: (conv_id, place, edit, role, text); leave out ``edit = 'D'`` for the repaired turns.

    ``turns`` has (conv_id, turn, role, text); other columns are ignored. Turns with the same
    number are ordered by role and text, and equal rows are repeated turns. A null role or text
    counts as one space, a null conv_id as a conversation of its own. Rows stream through the
    tasks, so that no conversation is held as a whole.
    """
    fields = [turns.schema["conv_id"], T.StructField("place", T.LongType()), *(T.StructField(c, T.StringType()) for c in ("edit", "role", "text"))]

    def work(batches):
        batches = iter(batches)
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv_id", first.schema.field(0).type), ("place", pa.int64()), *((c, pa.string()) for c in ("edit", "role", "text"))])
        yield from in_batches(
            ((conv, place, *edit) for conv, rows in by_conversation(chain([first], batches))
             for place, edit in enumerate(repair(((r[2], r[3]) for r in rows), {}))),
            schema,
        )

    return sorted_turns(turns).mapInArrow(work, T.StructType(fields))


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def report_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conv_id of ``conversations``: its faults, its repair's cost and edits, and a digest.

    gaps: numbers missing between the first and last turn. blank, duplicate, truncated: turns by
    their first fault. illegal: neighbours whose roles can't follow each other. audit: the edits'
    first letters. repaired_sha256: of the repaired turns as lines ``role:text``. Without turns
    all counts are 0 and the texts empty. Rows are read as in :func:`repair_conversations`.
    """
    fields = [turns.schema["conv_id"], *(T.StructField(c, T.LongType()) for c in COUNTS), *(T.StructField(c, T.StringType()) for c in ("audit", "repaired_sha256"))]

    def summary(conv, rows):
        numbers, report = {"low": None, "high": None, "distinct": 0}, {}

        def counted():
            for _, turn, role, text in rows:
                if turn is not None and turn != numbers["high"]:
                    numbers["low"] = turn if numbers["low"] is None else numbers["low"]
                    numbers["high"], numbers["distinct"] = turn, numbers["distinct"] + 1
                yield role, text

        audit, digest, between = [], hashlib.sha256(), b""
        for edit, role, text in repair(counted(), report):
            audit.append(edit)
            if edit != "D":
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"
        report["gaps"] = numbers["high"] - numbers["low"] + 1 - numbers["distinct"] if numbers["distinct"] else 0
        return (conv, *(report[c] for c in COUNTS), "".join(audit), digest.hexdigest())

    def work(batches):
        batches = iter(batches)
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv_id", first.schema.field(0).type), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())])
        yield from in_batches((summary(conv, rows) for conv, rows in by_conversation(chain([first], batches))), schema)

    found = sorted_turns(turns).mapInArrow(work, T.StructType(fields)).withColumnRenamed("conv_id", "_id")
    ids = conversations.select("conv_id").distinct()
    blank = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return ids.join(found, ids["conv_id"].eqNullSafe(found["_id"]), "left").select(
        "conv_id", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in COUNTS), *(F.coalesce(c, empty).alias(c) for c, empty in blank.items())
    )
