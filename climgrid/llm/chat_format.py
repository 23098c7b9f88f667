"""Chat transcripts with legal turns, at the lowest cost of repairs.

A legal conversation may begin with a system turn; then user and assistant take
turns, and the assistant has the last word. Dynamic programming over this automaton
finds the cheapest repair of a conversation: a turn is merged with the one
before, gets another role, or an empty turn is put before it.

Costs of a stretch of turns form a matrix from state to state, and matrices of
neighbouring stretches combine. A conversation of any length can so lie in
several partitions: only the matrices of conversations at partition edges meet
in one place, and every partition then repairs its own turns.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby, product

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stage
from ..sources.tables import table_path
from .textbytes import prepare_workers

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
#: What repairs cost. Naming the role of a turn without a known one costs less than changing one.
MERGE, RELABEL, NAME, INSERT = 1.0, 5.0, 0.5, 3.0


def _steps() -> dict[tuple[int, int], tuple[float, bool, tuple[int, ...]]]:
    """For each state and role of the next turn: the cost, whether it is merged, and the empty turns put before it."""
    found = {}
    for state, role in product(range(4), range(1, 4)):
        ways = [(0.0, False, ())] if role in NEXT[state] else []
        ways += [(INSERT, False, (a,)) for a in NEXT[state] if role in NEXT[a]]
        ways += [(MERGE, True, ())] if role == state else []
        if ways:
            found[state, role] = min(ways)
    return found


STEPS = _steps()
#: What it costs to end in each state: a conversation must not stop before the assistant's turn.
ENDING = {START: 0.0, SYSTEM: 2 * INSERT, USER: INSERT, ASSISTANT: 0.0}


def _relabel(given: int, role: int) -> float:
    return 0.0 if given == role else RELABEL if given else NAME


def cost_matrix(roles: list[int]) -> list[list[float]]:
    """The least cost of a stretch of turns, from every state to every state."""
    rows = []
    for start in range(4):
        costs = [0.0 if state == start else math.inf for state in range(4)]
        for given in roles:
            costs = [min((costs[s] + STEPS[s, role][0] + _relabel(given, role) for s in range(4) if (s, role) in STEPS), default=math.inf)
                     for role in range(4)]
        rows.append(costs)
    return rows


def repair(roles: list[int], start: int = START, end: int | None = None) -> list[int]:
    """The cheapest legal roles of the turns after state ``start``; the last is ``end`` if that is given."""
    costs, back = [0.0 if s == start else math.inf for s in range(4)], []
    for given in roles:
        best = [min(((costs[s] + STEPS[s, role][0] + _relabel(given, role), s) for s in range(4) if (s, role) in STEPS), default=(math.inf, 0))
                for role in range(4)]
        costs = [c for c, _ in best]
        back.append([s for _, s in best])
    state = end if end is not None else min(range(4), key=lambda s: costs[s] + ENDING[s])
    found = []
    for step in reversed(back):
        found.append(state)
        state = step[state]
    return found[::-1]


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the sorted rows of a partition."""
    part, place = TaskContext.get().partitionId(), 0
    for batch in batches:
        n = len(batch)
        yield batch.append_column("part", pa.array([part] * n, pa.int32())).append_column("place", pa.array(range(place, place + n), pa.int64()))
        place += n


def _given(table: pa.Table) -> list[int]:
    return [ROLES.index(r) if r in ROLES else 0 for r in ((x or "").strip().lower() for x in table.column("role").to_pylist())]


def _edges(table: pa.Table) -> pa.Table:
    """Cost matrices of the first and last conversation of a partition."""
    table = table.sort_by("place")
    talks, roles, rows = table.column("conv").to_pylist(), _given(table), []
    for conv in {talks[0]: 0, talks[-1]: 0}:
        rows.append((table.column("part")[0].as_py(), conv, [c for row in cost_matrix([r for t, r in zip(talks, roles, strict=True) if t == conv]) for c in row]))
    return pa.table({"part": pa.array([r[0] for r in rows], pa.int32()), "conv": pa.array([r[1] for r in rows], pa.int64()),
                     "costs": pa.array([r[2] for r in rows], pa.list_(pa.float64()))})


def _connect(edges: list[tuple[int, int | None, list[float]]]) -> dict[tuple[int, int | None], tuple[int, int, bool]]:
    """State before and after each stretch of the conversations that lie in several partitions, and whether it is the last."""
    found = {}
    for conv, own in groupby(sorted(edges, key=lambda e: (e[1] is not None, e[1] or 0, e[0])), key=lambda e: e[1]):
        own = list(own)
        if len(own) < 2:
            continue
        costs, back = [0.0, math.inf, math.inf, math.inf], []
        for _, _, m in own:
            best = [min((costs[s] + m[4 * s + t], s) for s in range(4)) for t in range(4)]
            costs = [c for c, _ in best]
            back.append([s for _, s in best])
        state = min(range(4), key=lambda s: costs[s] + ENDING[s])
        for k in range(len(own) - 1, -1, -1):
            before = back[k][state]
            found[own[k][0], conv] = (before, state, k == len(own) - 1)
            state = before
    return found


def _turn(role: int, text: str = "") -> str:
    return f"<|{ROLES[role]}|>\n{text}"


def _render(states: dict[tuple[int, int | None], tuple[int, int, bool]]):
    close = "<|end|>\n"

    def render(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        part, talks, roles = table.column("part")[0].as_py(), table.column("conv").to_pylist(), _given(table)
        texts, new, repairs, rendered = table.column("text").to_pylist(), [], [], []
        for conv, own in groupby(range(len(talks)), key=talks.__getitem__):
            own = list(own)
            state, end, last = states.get((part, conv), (START, None, True))
            for k, role in zip(own, repair([roles[k] for k in own], state, end), strict=True):
                _, merged, before = STEPS[state, role]
                text = (texts[k] or "").replace("<|", "< |")  # a text must not hold markers
                done = ["merged"] * merged + ["inserted"] * len(before) + ["relabelled"] * (roles[k] != role)
                head = "\n" + text if merged else close * (state != START) + "".join(_turn(r) + close for r in before) + _turn(role, text)
                new.append(ROLES[role])
                repairs.append(",".join(done))
                rendered.append(head)
                state = role
            if last:
                missing = {SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,)}.get(state, ())
                rendered[-1] += close + "".join(_turn(r) + close for r in missing)
                repairs[-1] = ",".join(filter(None, [repairs[-1], *["completed"] * bool(missing)]))
        return table.select(["conv", "turn", "part", "place"]).append_column("role", pa.array(new, pa.string())).append_column(
            "repairs", pa.array(repairs, pa.string())).append_column("rendered", pa.array(rendered, pa.string()))
    return render


def format_chats(turns: DataFrame) -> DataFrame:
    """Repair and render conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are taken in the order of ``turn``, those without a number first,
    equal numbers by role and text; repeated rows are turns of their own and get merged. Case and outer spaces of a role don't count;
    other roles than system, user and assistant, and null, count as unknown. A null text is empty. Rows without a ``conv_id`` form one conversation.
    Returns one row per row of ``turns``: ``conv_id``, ``turn``, the legal ``role``, the ``repairs``
    made (merged, inserted, relabelled, completed), and ``rendered``. The
    ``rendered`` texts of a conversation, joined in the order of ``part`` and ``place``, are its transcript.
    """
    prepare_workers(turns.sparkSession)
    turns = turns.select(F.col("conv_id").cast("long").alias("conv"), F.col("turn").cast("long"), "role", "text")
    order = ["conv", "turn", "role", F.xxhash64("text")]
    schema = "conv long, turn long, role string, text string, part int, place long"
    placed = stage(turns.repartitionByRange(*order).sortWithinPartitions(*order, "text")
                   .mapInArrow(_place, schema), "turns")
    edges = placed.select("conv", "role", "part", "place").groupBy("part").applyInArrow(_edges, "part int, conv long, costs array<double>")
    states = _connect([tuple(r) for r in edges.collect()])
    found = placed.groupBy("part").applyInArrow(_render(states), "conv long, turn long, part int, place long, role string, repairs string, rendered string")
    return found.select(F.col("conv").alias("conv_id"), "turn", "role", "repairs", "rendered", "part", "place")


def chat_transcripts(spark: SparkSession, tables: str) -> DataFrame:
    """All turns of ``conversations``, repaired and rendered."""
    return format_chats(spark.read.parquet(table_path(tables, "conversations")))
