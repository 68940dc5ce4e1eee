"""Repair the turn order of conversations at least cost, and render them as training text."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Turn numbers of one part. Longer conversations come in several parts, which are repaired as one.
PART_TURNS = 4096

ROLE_NAMES = {
    "system": "system", "developer": "system",
    "user": "user", "human": "user", "prompter": "user",
    "assistant": "assistant", "bot": "assistant", "model": "assistant", "gpt": "assistant",
}

#: Which roles may follow: a system turn only comes first, and users and assistants take turns. "" is the start.
NEXT = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
STATES = tuple(NEXT)
LAST = ("assistant",)

MERGE, RELABEL, GUESS, INSERT = 1, 2, 1, 3
_NEVER = 1 << 40


@cache
def moves(role: str | None) -> tuple[tuple[int, int, int, bool, str], ...]:
    """What can become of a turn: state before and after, cost, whether it joins the turn before, and the role of an empty turn put in between."""
    out = []
    for a, before in enumerate(STATES):
        for b, after in enumerate(STATES[1:], 1):
            label = 0 if role == after else RELABEL if role else GUESS
            if before == after:
                out.append((a, b, label + MERGE, True, ""))
            if after in NEXT[before]:
                out.append((a, b, label, False, ""))
            for between in NEXT[before]:
                if after in NEXT[between]:
                    out.append((a, b, label + INSERT, False, between))
    return tuple(sorted(out, key=lambda m: m[2]))


def total_costs(roles: list[str | None]) -> list[int]:
    """Least cost from each state before the turns to each state after them, row by row."""
    table = []
    for start in range(len(STATES)):
        costs = [0 if s == start else _NEVER for s in range(len(STATES))]
        for role in roles:
            new = [_NEVER] * len(STATES)
            for a, b, cost, _, _ in moves(role):
                new[b] = min(new[b], costs[a] + cost)
            costs = new
        table += costs
    return table


def end_cost(state: int) -> int:
    """Cost of ending after a state: nothing, or an empty turn that makes it a legal end."""
    return 0 if STATES[state] in LAST else INSERT if any(r in LAST for r in NEXT[STATES[state]]) else 2 * INSERT


def repair(roles: list[str | None], start: int = 0, end: int | None = None) -> tuple[int, list[tuple[str, bool, str]]]:
    """Least cost, and for each turn its new role, whether it joins the turn before, and the role of an empty turn before it.

    ``end``: the state to end in; None leaves it open and counts the cost of ending there.
    """
    costs, steps = [0 if s == start else _NEVER for s in range(len(STATES))], []
    for role in roles:
        new, step = [_NEVER] * len(STATES), [None] * len(STATES)
        for move in moves(role):
            if (cost := costs[move[0]] + move[2]) < new[move[1]]:
                new[move[1]], step[move[1]] = cost, move
        costs = new
        steps.append(step)
    state = min(range(len(STATES)), key=lambda s: costs[s] + end_cost(s)) if end is None else end
    total, out = costs[state] + (end_cost(state) if end is None else 0), []
    for step in reversed(steps):
        before, after, _, joins, between = step[state]
        out.append((STATES[after], joins, between))
        state = before
    return total, out[::-1]


def render(turns: list[tuple[str, bool, str]], texts: list[str], first: bool, last: bool) -> str:
    """The repaired turns as text. A part that isn't the ``last`` leaves its final turn open for the next."""
    parts, opened = [], not first
    begin = lambda role: f"<|{role}|>\n"
    for (role, joins, between), text in zip(turns, texts, strict=True):
        if joins:
            parts.append(f"\n\n{text}")
            continue
        parts.append("<|end|>\n" if opened else "")
        parts.append(f"{begin(between)}<|end|>\n" if between else "")
        parts.append(begin(role) + text)
        opened = True
    if last:
        parts.append("<|end|>\n")
        role = turns[-1][0]
        while role not in LAST:
            role = next((r for r in NEXT[role] if r in LAST), NEXT[role][0])
            parts.append(f"{begin(role)}<|end|>\n")
    return "".join(parts)


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list[tuple]]:
    """Runs of rows that are equal in their first columns."""
    held: list[tuple] = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if held and held[-1][:keys] != row[:keys]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def _costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _groups(batches, 2):
        costs = pa.array([total_costs([r[2] for r in rows])], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array([rows[0][0]], pa.string()), pa.array([rows[0][1]], pa.int64()), costs], ["conv", "part", "costs"])


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """States before and after each part of a long conversation."""
    for rows in _groups(batches, 1):
        n, costs, steps = len(STATES), [0] + [_NEVER] * (len(STATES) - 1), []
        for _, _, table in rows:
            best = [min((costs[a] + table[a * n + b], a) for a in range(n)) for b in range(n)]
            costs = [c for c, _ in best]
            steps.append([a for _, a in best])
        state, out = min(range(n), key=lambda s: costs[s] + end_cost(s)), []
        for (conv, part, _), step in zip(reversed(rows), reversed(steps), strict=True):
            out.append((conv, part, step[state], state, part == rows[-1][1]))
            state = step[state]
        yield pa.RecordBatch.from_pylist([dict(zip(("conv", "part", "start", "end", "last"), r, strict=True)) for r in out])


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = []
    for rows in _groups(batches, 2):
        conv, part, _, _, start, end, last = rows[0]
        roles = [r[2] for r in rows]
        cost, turns = repair(roles, start or 0, None if last is not False else end)
        changed = sum(joins or bool(between) or role != old for (role, joins, between), old in zip(turns, roles, strict=True))
        found.append((conv, part, len(rows), changed, cost, render(turns, [r[3] for r in rows], not start, last is not False)))
        if len(found) == 1000:
            yield _batch(found)
            found = []
    if found:
        yield _batch(found)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), *[pa.int64()] * 4, pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["conv", "part", "n_turns", "n_changed", "cost", "text"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text per conversation, with its turn order repaired at least cost.

    ``turns``: ``conv_id``, ``turn``, ``role``, ``text``. Legal conversations may start with a system turn and go on with user and assistant in turn, the assistant
    last. A turn may join the one before, take another role, or follow an empty turn; each has its cost, and dynamic programming finds the cheapest repair.
    Returns ``conv_id``, ``part``, ``n_turns``, ``n_changed`` (turns that were changed), ``cost`` and ``text``.

    A conversation of more than ``PART_TURNS`` turn numbers has several rows, whose texts join to the whole in the order of ``part``; each is repaired in a
    task of its own once the states between them are known. Turns without a number come last, in a long conversation as a part of their own. Turns of equal number
    are ordered by role and text.
    Unknown and null roles are cheap to label, null texts are empty, repeated rows count as turns. Turns without a ``conv_id`` belong to no conversation and are left out.
    """
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    given = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("string").alias("conv"),
        F.floor(F.col("turn") / PART_TURNS).cast("long").alias("part"),
        names[F.lower(F.trim("role"))].alias("role"), F.coalesce("text", F.lit("")).alias("text"), "turn",
    )
    ends = given.groupBy("conv").agg(F.max("part").alias("end"), F.count_if(F.col("part").isNull()).alias("loose")).where("loose > 0 and end > 0")
    loose = given.where("part is null").join(ends, "conv", "left").withColumn("part", F.coalesce(F.col("end") + 1, F.lit(0)))
    rows = given.where("part is not null").unionByName(loose.select(given.columns))
    order = ["conv", "part", F.asc_nulls_last("turn"), "role", "text"]
    long = rows.select("conv", "part").distinct().withColumn("parts", F.count("*").over(Window.partitionBy("conv"))).where("parts > 1")
    costs = (
        rows.join(long.select("conv", "part"), ["conv", "part"], "left_semi").repartition("conv", "part").sortWithinPartitions(*order)
        .select("conv", "part", "role").mapInArrow(_costs, "conv string, part long, costs array<long>")
    )
    borders = costs.repartition("conv").sortWithinPartitions("conv", "part").mapInArrow(_borders, "conv string, part long, start long, end long, last boolean")
    placed = rows.join(borders, ["conv", "part"], "left").repartition("conv", "part").sortWithinPartitions(*order)
    texts = placed.select("conv", "part", "role", "text", "start", "end", "last").mapInArrow(
        _write, "conv string, part long, n_turns long, n_changed long, cost long, text string"
    )
    return texts.select(F.col("conv").cast(turns.schema["conv_id"].dataType).alias("conv_id"), "part", "n_turns", "n_changed", "cost", "text")
