"""Repair chats whose turns are missing, repeated, empty, cut off or given to the wrong speaker.

A repaired chat has an optional system turn and then pairs of a user's and an assistant's turn, or no turn at
all. It comes from the stored turns by the cheapest edits: Keep a turn, Rerole it to user or assistant, Delete
it, or Insert an empty one. Each edit has its initial, so the edits of a chat are a word over D, I, K and R; of
equally cheap ones the first word in alphabetical order counts.

Each way to go on is one whole number: its high digits are the cost, its low digits the letters from left to
right, with zeros after the last. The least number is thus the cheapest way and the first word in one, and an
ordinary search for the shortest path decides everything.

A chat is never held as a whole. Every turn is sent twice, first as a few bytes of facts and then with its
text, so that all edits are known when the texts pass by.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
COSTS = {"keep": 0, "insert": 2, "rerole": 2, "delete": 3, "truncated": 1}
#: The letters as digits, in alphabetical order; zero stands for no letter.
LETTERS = {"1": "D", "2": "I", "3": "K", "4": "R"}
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4

# What the repaired turns end with: nothing yet, a system, a user's or an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: What an added or reroled turn becomes after each of them.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Turns whose ways are searched at a time. Longer chats are joined from such parts, as long numbers are slow.
PART = 256
#: Characters of text that are gathered before rows are passed on.
BATCH_CHARS = 4 << 20


def after(state: int, initial: str) -> int | None:
    """What the turns end with after one more whose role has this initial; None if it can't follow."""
    if initial == "s":
        return SYSTEM if state == START else None
    return NEXT[state] if ROLES[NEXT[state]][0] == initial else None


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """The least cost and the first word of edits for turns given as (initial of the role, fault)."""
    ways = {START: (0, ""), ASSISTANT: (0, "")}
    for first in reversed(range(0, max(len(turns), 1), PART)):
        part = _part_ways(turns[first:first + PART])
        ways = {s: min((cost + ways[e][0], word + ways[e][1]) for e, (cost, word) in ends.items() if e in ways)
                for s, ends in part.items()}
    return ways[START]


def _part_ways(turns: list[tuple[str, str | None]]) -> list[dict[int, tuple[int, str]]] | dict:
    """For each state before some turns and each state after them, the least cost and its first word."""
    digits = 3 * len(turns) + 2  # at most two turns are worth inserting in one place
    bits = 3 * digits
    letters = (1 << bits) - 1
    never = 1 << (bits + 64)

    def edit(letter: int, cost: int, rest: int) -> int:
        return ((rest >> bits) + cost << bits) + (letter << bits - 3) + ((rest & letters) >> 3)

    def inserting(rest: list[int]) -> list[int]:
        one = [edit(INSERT, COSTS["insert"], rest[NEXT[s]]) for s in range(4)]
        two = [edit(INSERT, COSTS["insert"], one[NEXT[s]]) for s in range(4)]
        return [min(w) for w in zip(rest, one, two)]

    ways: dict[int, dict[int, tuple[int, str]]] = {s: {} for s in range(4)}
    for end in range(4):
        best = inserting([0 if s == end else never for s in range(4)])
        for initial, fault in reversed(turns):
            rest, best = best, []
            for s in range(4):
                options = [edit(DELETE, COSTS["delete"], rest[s])]
                if fault not in ("blank", "duplicate"):
                    extra = COSTS["truncated"] if fault else 0
                    options.append(edit(REROLE, COSTS["rerole"] + extra, rest[NEXT[s]]))
                    if (kept := after(s, initial)) is not None:
                        options.append(edit(KEEP, COSTS["keep"] + extra, rest[kept]))
                best.append(min(options))
            best = inserting(best)
        for s, way in enumerate(best):
            if way < never:
                word = f"{way & letters:0{digits}o}".rstrip("0").translate(str.maketrans(LETTERS))
                ways[s][end] = (way >> bits, word)
    return ways


def repair_edits(turns: DataFrame) -> DataFrame:
    """The edits of each chat in order, one row each, from turns with ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``edit`` (D, I, K or R), ``fault`` (blank, duplicate, truncated or null), ``turn`` and
    ``old_role`` (null for an inserted turn), ``role`` and ``text`` (after the edit; null for a deleted turn).
    The edits of one chat lie together and in order in one partition, where ``repair_reports`` reads them.

    Turns are taken in the order of ``turn``, null first; those with an equal one by role, then in a fixed order.
    A null role or text counts as one space, rows with a null ``conv_id`` are one chat. Repeated rows are
    duplicates and get deleted. Further columns are ignored, and an empty table has no edits.
    """
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    end = F.rtrim(F.col("text"), F.lit(SPACES))
    fault = F.when(end == "", "blank").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")
    same = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    twice = (rows.withColumns({"same": same, "fault": fault})
             .withColumn("facts", F.explode(F.array(F.lit(True), F.lit(False))))
             .withColumn("text", F.when(~F.col("facts"), F.col("text"))))
    return (twice.repartition("conv_id")
            .sortWithinPartitions("conv_id", F.desc("facts"), F.asc_nulls_first("turn"), "role", "same")
            .select("conv_id", "facts", "turn", "role", "same", "fault", "text")
            .mapInArrow(_edit_rows, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, edit string, fault string,"
                                    " turn long, old_role string, role string, text string"))


def _edit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "edit", "fault", "turn", "old_role", "role", "text"]
    out: list[tuple] = []
    size, kind = 0, None

    def batch() -> pa.RecordBatch:
        columns = list(zip(*out))
        types = [kind, pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    def inserts() -> None:
        nonlocal state
        while word and word[-1] == "I":
            word.pop()
            state = NEXT[state]
            out.append((chat, "I", None, None, None, ROLES[state], ""))

    chat, was_facts, facts, faults, seen, word, state = None, False, [], [], set(), [], START
    for rows in batches:
        kind = rows.column(0).type
        for conv, is_facts, turn, role, same, fault, text in zip(*(c.to_pylist() for c in rows.columns)):
            if is_facts:
                if not was_facts:
                    inserts()  # those after the last turn of the chat before
                    chat, facts, faults, seen = conv, [], [], set()
                elif conv != chat:
                    raise ValueError("the turns of a chat are not together")
                if same in seen and fault != "blank":
                    fault = "duplicate"
                seen.add(same)
                facts.append((role[:1], fault))
                faults.append(fault)
            else:
                if was_facts:
                    word, state = list(reversed(cheapest_edits(facts)[1])), START
                    faults.reverse()
                    facts, seen = [], set()
                inserts()
                edit, fault = word.pop(), faults.pop()
                if edit == "D":
                    out.append((chat, edit, fault, turn, role, None, None))
                else:
                    state = after(state, role[:1]) if edit == "K" else NEXT[state]
                    out.append((chat, edit, fault, turn, role, role if edit == "K" else ROLES[state], text))
                    size += len(text)
            was_facts = is_facts
            if size >= BATCH_CHARS or len(out) >= 10_000:
                yield batch()
                out, size = [], 0
    inserts()
    if out:
        yield batch()


def repair_reports(edits: DataFrame, chats: DataFrame | None = None) -> DataFrame:
    """One row per chat from the rows of ``repair_edits``, read in their stored order.

    ``gaps`` (turn numbers missing between the least and the greatest), ``blank``, ``duplicate``, ``truncated``,
    ``illegal`` (neighbouring turns whose roles can't follow each other), ``cost``, ``audit`` (the edits' letters)
    and ``repaired_sha256`` (of the repaired turns as ``role:text`` lines).

    With ``chats``, a table with ``conv_id``, each of its chats has a row, and one without turns has zeros.
    """
    kind = edits.schema["conv_id"].dataType.simpleString()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    reports = edits.mapInArrow(_report_rows, f"conv_id {kind}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")
    if chats is None:
        return reports
    named = reports.withColumnRenamed("conv_id", "__chat")
    nothing = {**{c: F.lit(0).cast("long") for c in counts}, "audit": F.lit(""), "repaired_sha256": F.lit(hashlib.sha256().hexdigest())}
    return (chats.select("conv_id").distinct().join(named, F.col("conv_id").eqNullSafe(F.col("__chat")), "left")
            .select("conv_id", *[F.coalesce(F.col(c), empty).alias(c) for c, empty in nothing.items()]))


class _Report:
    """The figures of one chat while its edits pass by."""

    def __init__(self, chat):
        self.chat, self.turns, self.first, self.last = chat, 0, None, None
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.cost, self.audit, self.role, self.lines = 0, 0, [], None, 0
        self.hash = hashlib.sha256()

    def add(self, edit, fault, turn, old_role, role, text) -> None:
        self.audit.append(edit)
        self.cost += COSTS[{"D": "delete", "I": "insert", "K": "keep", "R": "rerole"}[edit]]
        if fault:
            self.faults[fault] += 1
            self.cost += COSTS["truncated"] * (fault == "truncated" and edit != "D")
        if old_role is not None:
            self.illegal += self.role is not None and self.role[:1] + old_role[:1] not in ("su", "ua", "au")
            self.role = old_role
            if turn is not None:
                self.first = turn if self.first is None else self.first
                self.turns += turn != self.last
                self.last = turn
        if edit != "D":
            self.hash.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = 0 if self.last is None else self.last - self.first + 1 - self.turns
        return self.chat, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.hash.hexdigest()


def _report_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    report = None
    for batch in batches:
        done = []
        for chat, *edit in zip(*(c.to_pylist() for c in batch.columns)):
            if report is None or chat != report.chat:
                done += [report.row()] if report else []
                report = _Report(chat)
            report.add(*edit)
        if done:
            yield _report_batch(done, batch.column(0).type)
    if report:
        yield _report_batch([report.row()], batch.column(0).type)


def _report_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    types = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
