"""Cheapest repair of damaged conversations by a Viterbi search that runs on all chunks at once.

A legal conversation is an optional system message, then user and assistant in
turn, and ends with the assistant. Turns are kept, given another role or
deleted, and empty ones are inserted, at least total cost.

The search runs from the last turn back. A long conversation lies in several
chunks, so each chunk first starts from a speculative vector of costs, one for
each state. The chunks then run again from what their successor found, until
no vector changes by more than a constant. That takes few passes, because a
few turns are enough to make the costs of all states depend on each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from growthwatch.session import shared_dir

# States: nothing yet, after a system, a user and an assistant message.
INITIALS = ["", "s", "u", "a"]
# The state that a user or assistant message leads to, and the one that each initial leads to, by state.
NEXT = [2, 2, 3, 2]
KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
ROLES = {2: "user", 3: "assistant"}
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
# What is left to pay after the last turn: a legal end is free, others need inserted messages.
END = (0, 2 * INSERT, INSERT, 0)

BLANKS = " \t\n\x0b\f\r"
FAULTS = ["", "blank", "duplicate", "truncated"]
# Edits that go into one batch of results.
BATCH_EDITS = 4096


@cache
def step(initial: str, fault: str, later: tuple[int, ...]) -> tuple[tuple[int, ...], str]:
    """Costs from each state before a turn, less their minimum, and the first edit to make there.

    ``later`` holds the costs after the turn. Of equally cheap edits the one
    whose letter comes first in ASCII is taken: D, I, K, R.
    """
    options = []
    for state in range(len(INITIALS)):
        found = {"D": DELETE + later[state]}
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED if fault == "truncated" else 0
            if state in KEPT.get(initial, {}):
                found["K"] = KEEP + extra + later[KEPT[initial][state]]
            found["R"] = REROLE + extra + later[NEXT[state]]
        options.append(found)
    costs = [min(found.values()) for found in options]
    for _ in INITIALS:
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    for state, found in enumerate(options):
        found["I"] = INSERT + costs[NEXT[state]]
    edits = "".join(min(edit for edit, cost in found.items() if cost == costs[state]) for state, found in enumerate(options))
    return tuple(cost - min(costs) for cost in costs), edits


def sweep(turns: list[tuple[str, str]], later: tuple[int, ...]) -> tuple[tuple[int, ...], list[str]]:
    """From the last of the (initial, fault) pairs back: the costs before the first one, and the edits by state at each."""
    edits = []
    for initial, fault in reversed(turns):
        later, found = step(initial, fault, later)
        edits.append(found)
    return later, edits[::-1]


def after(state: int, edit: str, initial: str) -> int:
    """The state that an edit leads to."""
    return state if edit == "D" else KEPT[initial][state] if edit == "K" else NEXT[state]


def trace(turns: list[tuple[str, str]], edits: list[str], state: int) -> tuple[int, list[tuple[int, str, int]]]:
    """Follow the cheapest edits from ``state``: the last state, and (turn, edit, state after it) for each edit."""
    path = []
    for at, (initial, _) in enumerate(turns):
        while True:
            edit = edits[at][state]
            state = after(state, edit, initial)
            path.append((at, edit, state))
            if edit != "I":
                break
    return state, path


def closing(state: int) -> list[int]:
    """The states that the messages inserted after the last turn lead to."""
    found = []
    while END[state]:
        state = NEXT[state]
        found.append(state)
    return found


def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, bool]]:
    """The turns of each conversation in this partition, and whether they are the last ones here."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        marks = batch.column("opens").to_numpy(zero_copy_only=False)
        edges = [0, *np.flatnonzero(marks).tolist(), batch.num_rows]
        for low, high in zip(edges, edges[1:], strict=False):
            if low < batch.num_rows and marks[low] and held:
                yield pa.Table.from_batches(held), False
                held = []
            if high > low:
                held.append(batch.slice(low, high - low))
    if held:
        yield pa.Table.from_batches(held), True


def judged(table: pa.Table) -> list[tuple[str, str]]:
    return list(zip(table.column("initial").to_pylist(), table.column("fault").to_pylist(), strict=True))


def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark where a conversation opens in this partition, and turns equal to the one before them as duplicates."""
    before = None
    for batch in batches:
        rows = list(zip(*[batch.column(name).to_pylist() for name in ("conv_id", "turn", "print")], strict=True))
        faults, opens = batch.column("fault").to_pylist(), []
        for at, row in enumerate(rows):
            if row == before and faults[at] != "blank":
                faults[at] = "duplicate"
            opens.append(before is None or row[0] != before[0])
            before = row
        columns = [*(batch.column(name) for name in batch.schema.names if name not in ("fault", "print")), pa.array(faults, pa.string()), pa.array(opens, pa.bool_())]
        yield pa.RecordBatch.from_arrays(columns, [*(name for name in batch.schema.names if name not in ("fault", "print")), "fault", "opens"])


def converge(marks: DataFrame) -> tuple[dict[int, tuple[int, ...]], dict[int, int], set[int]]:
    """The costs after the last turn of each partition, the state before its first turn, and the partitions that end a conversation.

    Only conversations that cross the border of partitions need them. The
    driver sees one small row for each partition.
    """
    conversation = marks.schema["conv_id"].dataType.simpleString()
    known, later, stale = {}, {}, None
    while stale is None or stale:
        shared = marks.sparkSession.sparkContext.broadcast(stale)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for number, (turns, last) in enumerate(stretches(batches)):
                part, name = turns.column("part")[0].as_py(), turns.column("conv_id").slice(0, 1).combine_chunks()
                if shared.value is not None and part not in shared.value:
                    return
                if number and not last:
                    continue
                pairs = judged(turns)
                costs, edits = sweep(pairs, shared.value[part] if last and shared.value else END)
                if not number:
                    first, opening = name, costs
                if last:
                    leaving = [trace(pairs, edits, state)[0] for state in range(len(INITIALS))]
                    columns = [pa.array([part], pa.int32()), first, name, pa.array([not number]), *(pa.array([found], pa.list_(pa.int32())) for found in (opening, leaving))]
                    yield pa.RecordBatch.from_arrays(columns, ["part", "first", "last", "whole", "opening", "leaving"])

        found = marks.mapInArrow(run, f"part int, first {conversation}, last {conversation}, whole boolean, opening array<int>, leaving array<int>").collect()
        known |= {row.part: row for row in found}
        later |= stale or dict.fromkeys(known, END)
        order = sorted(known)
        goes_on = {part: next_ for part, next_ in zip(order, order[1:], strict=False) if known[part].last == known[next_].first}
        expected = {part: tuple(known[goes_on[part]].opening) if part in goes_on else END for part in order}
        stale = {part: costs for part, costs in expected.items() if costs != later[part]}
    states, state, before = {}, 0, None
    for row in (known[part] for part in order):
        states[row.part] = state if before is not None and before.last == row.first else 0
        state, before = row.leaving[states[row.part] if row.whole else 0], row
    return later, states, set(order) - goes_on.keys()


def repair(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation of ``turns`` (conv_id, turn, role, text) legal.

    Turns are ordered by ``turn``, nulls first, and equal ones by role and
    text. A turn is *blank* without any character but white space, else a
    *duplicate* if role and text stood earlier in the conversation, else
    *truncated* if it does not end with ``.``, ``!`` or ``?``. Blank turns and
    duplicates have to be deleted. To keep a turn costs nothing, another role
    2, a deletion 3, an inserted empty message 2, and a truncated turn that
    stays 1. Of equally cheap repairs the one whose letters come first in ASCII
    is taken.

    Returns one row for each edit: conv_id, step (increasing in a
    conversation), edit (K, R, D or I), turn, given_role, role (after the
    repair, null for a deleted turn), text and fault. Inserted messages have no
    turn, given_role and fault. The first letter of a role decides what it is;
    a null or unknown one cannot be kept. Turns without a conv_id form one
    conversation. Other columns are left out.
    """
    shared_dir(turns.sparkSession)
    rest = F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))
    fault = F.when(rest == "", "blank").when(~F.right(rest, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
    given = turns.select("conv_id", "turn", "role", "text", fault.alias("fault"), F.md5(F.concat_ws(":", F.length("role"), "role", "text").cast("binary")).alias("print"))
    # Null turns come first, so a place is found by a pair that sorts them so.
    place = F.struct(F.col("turn").isNotNull(), "turn")
    repeated = given.groupBy(F.col("conv_id").alias("_conv"), F.col("print").alias("_print")).agg(F.min(place).alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    known = given.join(repeated, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("print") == F.col("_print")), "left")
    known = known.withColumn("fault", F.when((F.col("fault") != "blank") & (place > F.col("_first")), "duplicate").otherwise(F.col("fault")))
    order = ["conv_id", "turn", "role", "text"]
    dealt = known.select(*order, "fault", "print", F.coalesce(F.left("role", F.lit(1)), F.lit("")).alias("initial"))
    # Texts may be very long, so ranges are cut by their beginnings.
    ranged = dealt.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(64))).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
    fields = [field for field in ranged.schema.fields if field.name not in ("fault", "print")]
    marked = ranged.mapInArrow(mark, StructType([*fields, StructField("fault", StringType()), StructField("opens", BooleanType())])).checkpoint()
    shared = turns.sparkSession.sparkContext.broadcast(converge(marked.select("part", "conv_id", "initial", "fault", "opens").checkpoint()))

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        later, states, ends = shared.value
        number = 0
        for table, last in stretches(batches):
            part, pairs = table.column("part")[0].as_py(), judged(table)
            _, edits = sweep(pairs, later[part] if last else END)
            state, path = trace(pairs, edits, states[part] if not number else 0)
            if not last or part in ends:
                path += [(len(pairs) - 1, "I", state) for state in closing(state)]
            for low in range(0, len(path), BATCH_EDITS):
                yield rows(table, path[low : low + BATCH_EDITS], (part << 40) + number)
                number += len(path[low : low + BATCH_EDITS])

    kinds = {field.name: field.dataType for field in turns.schema.fields}
    names = {"conv_id": kinds["conv_id"], "step": LongType(), "edit": StringType(), "turn": kinds["turn"], "given_role": StringType(), "role": StringType(), "text": StringType(), "fault": StringType()}
    return marked.mapInArrow(edit, StructType([StructField(name, kind) for name, kind in names.items()]))


def rows(table: pa.Table, path: list[tuple[int, str, int]], step: int) -> pa.RecordBatch:
    """The edits of ``path`` with the turns that they change."""
    at, edits, states = zip(*path, strict=True)
    own = pa.array([None if edit == "I" else turn for turn, edit in zip(at, edits, strict=True)], pa.int64())
    turn, given, text, fault = (table.column(name).combine_chunks().take(own) for name in ("turn", "role", "text", "fault"))
    conversation = table.column("conv_id").combine_chunks().take(pa.array(at))
    role = [old if edit == "K" else None if edit == "D" else ROLES[state] for old, edit, state in zip(given.to_pylist(), edits, states, strict=True)]
    steps = pa.array(np.arange(step, step + len(path)))
    return pa.RecordBatch.from_arrays([conversation, steps, pa.array(edits), turn, given, pa.array(role, pa.string()), text, fault], ["conv_id", "step", "edit", "turn", "given_role", "role", "text", "fault"])


class Report:
    """What ``reports`` returns for one conversation, gathered edit by edit."""

    def __init__(self, conversation):
        self.conversation, self.edits, self.digest, self.written = conversation, [], hashlib.sha256(), False
        self.faults, self.cost, self.illegal, self.initial = dict.fromkeys(FAULTS, 0), 0, 0, None
        self.first = self.turn = None
        self.turns = 0

    def add(self, edit: str, turn: int | None, given: str | None, role: str | None, text: str | None, fault: str | None) -> None:
        self.edits.append(edit)
        self.cost += {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
        if edit != "D":
            self.digest.update(f"{chr(10) if self.written else ''}{role}:{text or ''}".encode())
            self.written = True
        if edit == "I":
            return
        self.faults[fault] += 1
        initial = (given or "")[:1]
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.turns = turn, self.turns + 1

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return self.conversation, gaps, *(self.faults[fault] for fault in FAULTS[1:]), self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest()


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def reports(edits: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair``: how damaged it was, and what its repair came to.

    Returns conv_id, gaps (missing numbers between the first and last turn),
    blank, duplicate and truncated (turns with that fault), illegal (neighbours
    whose roles cannot follow each other), cost, audit (the letters of the
    edits) and repaired_sha256 (of the repaired ``role:text``, joined by line
    ends). A digest needs its messages in order, so each conversation streams
    through one task, which holds nothing of it but the letters.
    """
    kind = edits.schema["conv_id"]
    schema = StructType([kind, *(StructField(name, LongType()) for name in COUNTS), StructField("audit", StringType()), StructField("repaired_sha256", StringType())])
    names = ["edit", "turn", "given_role", "role", "text", "fault"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report = None
        for batch in batches:
            found = []
            for conversation, *values in zip(*(batch.column(name).to_pylist() for name in ["conv_id", *names]), strict=True):
                if report is None or report.conversation != conversation:
                    found += [report.row()] if report else []
                    report = Report(conversation)
                report.add(*values)
            yield from report_rows(found, batch.schema.field("conv_id").type)
        if report:
            yield from report_rows([report.row()], batch.schema.field("conv_id").type)

    def report_rows(found: list[tuple], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
        if found:
            conversation, *counts, audit, digest = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(conversation, kind), *(pa.array(c, pa.int64()) for c in counts), pa.array(audit), pa.array(digest)], schema.names)

    return edits.repartition("conv_id").sortWithinPartitions("conv_id", "step").select("conv_id", *names).mapInArrow(run, schema)
