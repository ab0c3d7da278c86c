"""Chat formatting with the cheapest repair of the order of roles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthwatch.llm.groups import whole_groups
from growthwatch.session import shared_dir

# States are the role of the last message; a conversation starts without one.
STATES = ["", "system", "user", "assistant"]
NEXT = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
MERGE, RELABEL, INSERT = 1.0, 2.0, 3.0
START, END = "<|im_start|>", "<|im_end|>\n"


def moves(role: str | None) -> tuple[np.ndarray, dict[tuple[int, int], str]]:
    """The least cost of a turn with this role from each state to each state, and what is done for it."""
    costs, actions = np.full((len(STATES),) * 2, np.inf), {}
    for s, state in enumerate(STATES):
        for t, target in enumerate(STATES[1:], 1):
            relabel = 0 if target == role else RELABEL
            change = "relabel" if relabel else ""
            options = []
            if target in NEXT[state]:
                options.append((relabel, change or "keep"))
            if target == state:
                options.append((MERGE + relabel, " ".join(filter(None, ["merge", change]))))
            for between in NEXT[state]:
                if target in NEXT[between]:
                    options.append((INSERT + relabel, " ".join(filter(None, [f"insert {between}", change]))))
            if options:
                costs[s, t], actions[s, t] = min(options)
    return costs, actions


MOVES = {role: moves(role) for role in [None, *STATES[1:]]}


def of_role(role: str | None) -> tuple[np.ndarray, dict]:
    role = (role or "").strip().lower()
    return MOVES[role if role in STATES[1:] else None]


def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """The turns of each conversation in this partition."""
    for table in whole_groups(batches, "conversation"):
        keys = table.column("conversation").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
        for low, high in zip(edges, edges[1:], strict=False):
            yield int(keys[low]), table.slice(low, high - low)


def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cost of each stretch of turns between any two states."""
    for conversation, turns in stretches(batches):
        total = np.where(np.eye(len(STATES), dtype=bool), 0, np.inf)
        for role in turns.column("role").to_pylist():
            total = (total[:, :, None] + of_role(role)[0][None]).min(axis=1)
        columns = [pa.array([conversation]), turns.column("part").slice(0, 1).combine_chunks(), pa.array([len(turns)]), pa.array([total.ravel()], pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(columns, ["conversation", "part", "turns", "costs"])


def path(costs: list[np.ndarray], start: int, end: int | None) -> list[int]:
    """The cheapest states after each step, from ``start`` to ``end`` or any state."""
    reached, via = np.where(np.arange(len(STATES)) == start, 0, np.inf), []
    for cost in costs:
        through = reached[:, None] + cost
        via.append(through.argmin(axis=0))
        reached = through.min(axis=0)
    states = [int(reached.argmin()) if end is None else end]
    for step in reversed(via[1:]):
        states.append(int(step[states[-1]]))
    return states[::-1]


def render(text: str | None, state: int, target: int, action: str, last: bool) -> str:
    """A turn as it follows the text so far; markers inside the text are broken up."""
    text = (text or "").replace("<|", "< |")
    if action.startswith("merge"):
        out = "\n\n" + text
    else:
        out = END if state else ""
        if action.startswith("insert"):
            out += f"{START}{action.split()[1]}\n{END}"
        out += f"{START}{STATES[target]}\n{text}"
    return out + (END if last else "")


def format_chats(turns: DataFrame) -> DataFrame:
    """Repair and render conversations (conv_id, turn, role, text), turn by turn.

    A legal conversation is an optional system message, then user and assistant
    in turn, starting with the user. Turns are merged with the message before,
    relabelled, or preceded by an empty message, whichever costs least in
    total. Returns conv_id, turn, place (from 0), role (after repair), repair
    and rendered; the pieces of a conversation, joined by place, are its text.

    Turns without a conv_id are left out. Turns are ordered by ``turn``, nulls
    first, and equal ones by role and text. An unknown or null role always has
    to be relabelled, and a null text is an empty one.

    A long conversation is spread over several tasks: each first sums up what
    its stretch of turns costs between any two states, which fixes the states
    at its borders.
    """
    shared_dir(turns.sparkSession)
    order = ["conversation", "turn", "role", "text"]
    kept = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conversation"), "turn", "role", "text")
    ranged = kept.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    parts = ranged.mapInArrow(summarise, "conversation long, part int, turns long, costs array<double>").checkpoint()
    # Only the first and last conversation of a partition can go on elsewhere.
    split = parts.join(parts.groupBy("conversation").count().where("count > 1"), "conversation").orderBy("conversation", "part").collect()
    borders, together = {}, {}
    for row in split:
        together.setdefault(row.conversation, []).append(row)
    for conversation, rows in together.items():
        states, place = path([np.array(row.costs).reshape(len(STATES), -1) for row in rows], 0, None), 0
        for row, start, end in zip(rows, [0, *states], states, strict=False):
            borders[conversation, row.part] = (start, end, place, row is rows[-1])
            place += row.turns
    shared = turns.sparkSession.sparkContext.broadcast(borders)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conversation, table in stretches(batches):
            start, end, place, ends = shared.value.get((conversation, table.column("part")[0].as_py()), (0, None, 0, True))
            known = [of_role(role) for role in table.column("role").to_pylist()]
            states = path([costs for costs, _ in known], start, end)
            actions = [actions[pair] for (_, actions), pair in zip(known, zip([start, *states], states, strict=False), strict=True)]
            texts = table.column("text").to_pylist()
            pieces = [render(text, s, t, a, ends and i == len(texts) - 1) for i, (text, s, t, a) in enumerate(zip(texts, [start, *states], states, actions, strict=False))]
            columns = [table.column("conversation"), table.column("turn"), pa.array(np.arange(place, place + len(texts))), pa.array([STATES[t] for t in states]), pa.array(actions), pa.array(pieces)]
            yield from pa.table(columns, names=["conv_id", "turn", "place", "role", "repair", "rendered"]).combine_chunks().to_batches()

    return ranged.mapInArrow(repair, f"conv_id long, turn {ranged.schema['turn'].dataType.simpleString()}, place long, role string, repair string, rendered string")
