"""Repairing the order of roles in chat conversations.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  A generalised LR parse reads the turns of each
conversation against that grammar and also tries edits: delete a turn, change
its role, insert an empty one.  All attempts share one graph-structured stack.
Attempts with the same state on top have the same future, so only the cheapest
of them goes on; among equally cheap ones that is the one whose list of edits
comes first in ASCII order.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"

# Parser states, by what was read last, and where each role initial leads.
START, SYSTEM, USER, REPLY = range(4)
GOTO = {
    (START, "s"): SYSTEM,
    (START, "u"): USER,
    (SYSTEM, "u"): USER,
    (USER, "a"): REPLY,
    (REPLY, "u"): USER,
}
COMPLETE = (START, REPLY)
ROLES = {"u": "user", "a": "assistant"}  # roles that an edit may give
EXPECTED = {state: role for (state, role) in GOTO if role in ROLES}

SOUND_PAIRS = ("su", "ua", "au")
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

PARSED = "cost long, audit string, illegal long, turns array<struct<source: int, role: string>>"


def _merge(tops: dict, state: int, attempt: tuple[int, str]) -> bool:
    """Keep the better of the attempts that have ``state`` on top."""
    if state in tops and tops[state] <= attempt:
        return False
    tops[state] = attempt
    return True


def _with_inserts(tops: dict) -> dict:
    """Also the stacks reached by inserting turns before the next one."""
    waiting = list(tops)
    while waiting:
        state = waiting.pop()
        cost, audit = tops[state]
        after = GOTO[state, EXPECTED[state]]
        if _merge(tops, after, (cost + INSERT_COST, audit + "I")):
            waiting.append(after)
    return tops


@lru_cache(maxsize=10_000)
def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """Cost and edits (Keep, Rerole, Delete, Insert) that make the turns a
    sound conversation.  ``initials`` has one role initial per turn, ``faults``
    'b' (blank), 'd' (duplicate), 't' (truncated) or '-'."""
    tops = {START: (0, "")}
    for initial, fault in zip(initials, faults):
        after: dict = {}
        for state, (cost, audit) in _with_inserts(tops).items():
            _merge(after, state, (cost + DELETE_COST, audit + "D"))
            if fault in "bd":
                continue
            cost += TRUNCATED_COST if fault == "t" else 0
            if (state, initial) in GOTO:
                _merge(after, GOTO[state, initial], (cost, audit + "K"))
            _merge(after, GOTO[state, EXPECTED[state]], (cost + REROLE_COST, audit + "R"))
        tops = after
    tops = _with_inserts(tops)
    return min(tops[state] for state in COMPLETE if state in tops)


def _edited(initials: str, audit: str) -> list[dict]:
    """The turns that the edits leave: the place of the turn each comes from
    (-1: inserted) and its new role (None: unchanged)."""
    turns, state, source = [], START, 0
    for edit in audit:
        if edit != "D":
            role = initials[source] if edit == "K" else EXPECTED[state]
            turns.append(
                {"source": -1 if edit == "I" else source, "role": None if edit == "K" else ROLES[role]}
            )
            state = GOTO[state, role]
        source += edit != "I"
    return turns


def _parsed(initials: pd.Series, faults: pd.Series) -> pd.DataFrame:
    rows = []
    for roles, marks in zip(initials, faults):
        cost, audit = cheapest_edits(roles, marks)
        illegal = sum(a + b not in SOUND_PAIRS for a, b in zip(roles, roles[1:]))
        rows.append((cost, audit, illegal, _edited(roles, audit)))
    return pd.DataFrame(rows, columns=["cost", "audit", "illegal", "turns"])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The cheapest repair of every conversation in ``turns`` (``conv_id``,
    ``turn``, ``role``, ``text``; other columns are not read).

    Turns are taken by ``turn``, missing numbers first, ties by role and text.
    A turn's first fault counts: *blank* has nothing but blanks, *duplicate*
    repeats an earlier role and text, *truncated* does not end in ``.``, ``!``
    or ``?``.  Blank and duplicate turns are always deleted.  A deletion costs
    3, a changed role 2, an inserted turn 2, a truncated turn that stays 1.

    Returns one row per conversation: ``conv_id``, ``gaps`` (turn numbers
    missing between the first and the last), the numbers of ``blank``,
    ``duplicate`` and ``truncated`` turns, ``illegal`` (neighbours whose roles
    may not follow each other), ``cost``, ``audit`` (one letter per edit) and
    ``repaired`` (array of role and text).  A NULL text is empty, a NULL role
    is none of the known ones.  ``conversations`` may name further ``conv_id``
    values; those without turns get zeros and an empty repair.  An empty table
    gives an empty result.

    Only role initials and fault marks go to Python; texts stay in Spark.  A
    conversation is one row of the result, so it has to fit in a task.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), F.lit(True).alias("real")
    )
    if conversations is not None:
        named = conversations.select("conv_id").distinct()
        rows = rows.unionByName(named.withColumn("real", F.lit(False)), allowMissingColumns=True)

    seen = F.row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    told = F.rtrim(F.col("text"), F.lit(BLANKS))
    fault = (
        F.when(told == "", "b")
        .when(seen > 1, "d")
        .when(~F.right(told, F.lit(1)).isin(".", "!", "?"), "t")
        .otherwise("-")
    )
    turn = F.struct("turn", "role", "text", "fault")
    grouped = (
        rows.repartition("conv_id")  # serves the window and the grouping
        .withColumn("fault", fault)
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("real"), turn))).alias("rows"),
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).alias("gaps"),
            *[
                F.count_if(F.col("real") & (F.col("fault") == name[0])).alias(name)
                for name in ("blank", "duplicate", "truncated")
            ],
        )
    )
    initials = F.transform("rows.role", lambda role: F.rpad(F.left(role, F.lit(1)), 1, " "))
    parse = F.pandas_udf(_parsed, PARSED)
    parsed = grouped.withColumn("parsed", parse(F.array_join(initials, ""), F.array_join("rows.fault", "")))
    repaired = F.transform(
        "parsed.turns",
        lambda t: F.struct(
            F.coalesce(t["role"], F.get("rows.role", t["source"])).alias("role"),
            F.coalesce(F.get("rows.text", t["source"]), F.lit("")).alias("text"),
        ),
    )
    return parsed.select(
        "conv_id",
        F.col("gaps").cast("long").alias("gaps"),
        "blank",
        "duplicate",
        "truncated",
        "parsed.illegal",
        "parsed.cost",
        "parsed.audit",
        repaired.alias("repaired"),
    )
