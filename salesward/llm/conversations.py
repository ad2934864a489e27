"""Repair the turns of conversations with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then pairs
of a user turn and an assistant turn.  An iterative-deepening A* search finds
the edits that lead there: it goes through the edits in alphabetical order,
under a cost bound that rises until a path fits, and remembers from where it
failed.  So the path it finds is the first of the cheapest ones.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
#: Turns searched at once; the parts of a longer conversation are searched from the last to the first.
PART_TURNS = 64
_SPACES = " \t\n\v\f\r"

#: What may follow the start, a system, a user and an assistant turn; each turn leads to the state of its own letter.
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
#: What it costs to end in each state, and the edits for it.
_ENDS = {"": (0, ""), "s": (2 * INSERT, "II"), "u": (INSERT, "I"), "a": (0, "")}
#: The least that a turn costs, by its mark.
_LEAST = {"x": DELETE, "o": REROLE, "O": min(DELETE, REROLE + TRUNCATED)} | dict.fromkeys("SUA", TRUNCATED)


def _moves(mark: str, state: str) -> list[tuple[str, int, int, str]]:
    """Edits open at a turn, in alphabetical order: (letter, cost, turns passed, next state)."""
    answer = "a" if state == "u" else "u"
    moves = [("D", DELETE, 1, state), ("I", INSERT, 0, answer)]
    if mark != "x":
        flaw = TRUNCATED if mark.isupper() else 0
        if mark.lower() in _NEXT[state]:
            moves.append(("K", KEEP + flaw, 1, mark.lower()))
        moves.append(("R", REROLE + flaw, 1, answer))
    return moves


_MOVES = {(mark, state): _moves(mark, state) for mark in "xsuaoSUAO" for state in _NEXT}


def _search(marks: str, state: str, ends: dict[str, int]) -> tuple[int, str, str]:
    """Cost, edits and last state of the first cheapest path over ``marks``, if ending in a state costs ``ends``."""
    ahead = [min(ends.values())]
    for mark in reversed(marks):
        ahead.append(ahead[-1] + _LEAST.get(mark, 0))
    ahead.reverse()
    bound = ahead[0]
    while True:
        failed: dict[tuple[int, str], int] = {}
        beyond = []

        def visit(turn: int, state: str, left: int) -> tuple[str, str] | None:
            """Edits from here that cost ``left`` at most."""
            if turn == len(marks):
                if ends[state] <= left:
                    return "", state
                beyond.append(ends[state] - left)
                return None
            if failed.get((turn, state), -1) >= left:
                return None
            for letter, cost, passed, after in _MOVES[marks[turn], state]:
                over = cost + ahead[turn + passed] - left
                if over > 0:
                    beyond.append(over)
                elif found := visit(turn + passed, after, left - cost):
                    return letter + found[0], found[1]
            failed[turn, state] = left
            return None

        if found := visit(0, state, bound):
            return bound, *found
        bound += min(beyond)


def cheapest_edits(marks: str) -> tuple[int, str]:
    """Cost and edits that make a conversation sound; ties go to the edits that come first in ASCII order.

    ``marks`` has a letter for each turn: ``x`` if it must go, else ``s``, ``u`` or
    ``a`` if its role starts so and ``o`` for any other role, as a capital if the
    turn is truncated.  Edits are K(eep), R(erole), D(elete) and I(nsert).
    """
    parts = [marks[at : at + PART_TURNS] for at in range(0, len(marks), PART_TURNS)]
    ends, found = {state: cost for state, (cost, _) in _ENDS.items()}, []
    for number in range(len(parts) - 1, -1, -1):
        found.append({state: _search(parts[number], state, ends) for state in (_NEXT if number else [""])})
        ends = {state: cost for state, (cost, _, _) in found[-1].items()}
    state, edits = "", []
    for paths in reversed(found):
        _, path, state = paths[state]
        edits.append(path)
    return ends[""], "".join(edits) + _ENDS[state][1]


def _replay(marks: str, edits: str) -> tuple[list[int | None], list[str | None]]:
    """The repaired conversation: for each turn the one it comes from, and its role if that is new."""
    turns: list[int | None] = []
    roles: list[str | None] = []
    turn, state = 0, ""
    for edit in edits:
        if edit != "D":
            state = marks[turn].lower() if edit == "K" else "a" if state == "u" else "u"
            turns.append(None if edit == "I" else turn)
            roles.append(None if edit == "K" else "assistant" if state == "a" else "user")
        turn += edit != "I"
    return turns, roles


def _planned(marks: Column) -> Column:
    """The repair of each conversation: struct<cost, edits, turns, roles>."""

    def plan(column: pa.Array) -> pa.Array:
        known: dict[str, tuple] = {}
        for text in column.to_pylist():
            if text not in known:
                cost, edits = cheapest_edits(text)
                known[text] = cost, edits, *_replay(text, edits)
        cost, edits, turns, roles = zip(*map(known.__getitem__, column.to_pylist()), strict=True) if len(column) else [()] * 4
        columns = [pa.array(cost, pa.int64()), pa.array(edits, pa.string()), pa.array(turns, pa.list_(pa.int32())), pa.array(roles, pa.list_(pa.string()))]
        return pa.StructArray.from_arrays(columns, ["cost", "edits", "turns", "roles"])

    return F.arrow_udf(plan, "cost long, edits string, turns array<int>, roles array<string>")(marks)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of (conv_id, turn, role, text): its faults, the cheapest edits and the repaired turns.

    Turns are taken by ``turn``, null first; those with equal numbers by role and
    text.  A null role or text counts as a space, and a null conv_id as an id of
    its own; other columns don't matter.  Columns:

    * ``gaps``: turn numbers missing between the first and the last (0 if all are null);
    * ``blank``, ``duplicate``, ``truncated``: turns without a character but white
      space, with role and text of an earlier turn, and without a full stop, question
      mark or exclamation mark at the end; each turn counts for its first fault only;
    * ``illegal``: neighbours whose roles may not follow each other;
    * ``cost``, ``edits``: see ``cheapest_edits``; blank and duplicate turns must go;
    * ``repaired``: array of (role, text); inserted turns have an empty text.

    A conversation becomes one row, so it must fit into the memory of a task; the
    search itself goes over one letter per turn.  An empty table gives no rows.
    """
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    # Dealt out by conversation once; the window and the aggregation need no further shuffle.
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    end = F.rtrim("text", F.lit(_SPACES))
    flawed = filled.repartition("conv_id").withColumn("fault", (
        F.when(end == "", "blank").when(earlier, "duplicate").when(~F.substring(end, -1, 1).isin(".", "!", "?"), "truncated")
    ))
    initial = F.when(F.col("role").rlike("^[sua]"), F.substring("role", 1, 1)).otherwise("o")
    mark = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    counted = [F.count(F.when(F.col("fault") == fault, 1)).alias(fault) for fault in ("blank", "duplicate", "truncated")]
    whole = flawed.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1).alias("span"), *counted,
        F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", "role", "text", initial.alias("initial"), mark.alias("mark")))).alias("all"),
    )
    numbers = F.array_distinct(F.filter("all.turn", lambda turn: turn.isNotNull()))
    gaps = F.coalesce(F.col("span") - F.size(numbers), F.lit(0)).cast("long")
    initials = F.array_join("all.initial", "")
    # Every legal pair of neighbours, overlapping ones too, is found by looking ahead.
    legal = F.regexp_count(initials, F.lit("(?=su|ua|au)"))
    planned = whole.withColumn("illegal", (F.greatest(F.size("all") - 1, F.lit(0)) - legal).cast("long")).withColumn("plan", _planned(F.array_join("all.mark", "")))
    repaired = F.zip_with("plan.turns", "plan.roles", lambda turn, role: F.struct(
        F.coalesce(role, F.get("all", turn)["role"]).alias("role"), F.coalesce(F.get("all", turn)["text"], F.lit("")).alias("text")
    ))
    return planned.select("conv_id", gaps.alias("gaps"), "blank", "duplicate", "truncated", "illegal", "plan.cost", "plan.edits", repaired.alias("repaired"))
