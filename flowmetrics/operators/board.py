"""Board definitions and transition classification.

A board lists, per project, the status names in each of four lanes: TODO,
WIP, DONE and IGNORE. Names are matched without regard to case but with
white space intact, so ``'in review'`` on the board matches ``'In Review'`` in
the log while ``'Done '`` does not match ``'Done'``.

The board table is first reduced to one row per (board, upper-cased status)
with one boolean flag per lane. A transition then meets at most one board row
per project, so a status listed twice, or in two lanes, never duplicates a
transition. The reduced table is a few rows per board; it is broadcast to the
transition scan after its size is checked, so the large log is not shuffled
to classify it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.operators.joins import bounded_broadcast

LANES = ("TODO", "WIP", "DONE", "IGNORE")

_FLAG = {"TODO": "is_todo", "WIP": "is_wip", "DONE": "is_done", "IGNORE": "is_ignored"}


def board_status_flags(boards: DataFrame) -> DataFrame:
    """One row per (board_id, upper-cased status) with a flag per lane.

    Columns ``board_id, project_key, status, is_todo, is_wip, is_done,
    is_ignored``. Rows with a null status name are left out; repeated rows add
    nothing and a name in two lanes sets two flags.
    """
    lane = F.upper(F.col("lane"))
    return (
        boards.where(F.col("status_name").isNotNull())
        .groupBy("board_id", "project_key", F.upper("status_name").alias("status"))
        .agg(*[F.max(lane == F.lit(name)).alias(_FLAG[name]) for name in LANES])
    )


def known_statuses(boards: DataFrame) -> DataFrame:
    """Statuses each board defines in its TODO, WIP and DONE lanes (IGNORE excluded)."""
    return (
        boards.where(
            F.col("status_name").isNotNull() & F.upper("lane").isin("TODO", "WIP", "DONE")
        )
        .select("board_id", "project_key", F.upper("status_name").alias("status"))
        .distinct()
    )


def board_lane_conflicts(boards: DataFrame) -> DataFrame:
    """Board statuses listed in two or more lanes, with the sorted lane names."""
    flags = board_status_flags(boards)
    lanes = F.array_compact(
        F.array(*[F.when(F.col(_FLAG[name]), F.lit(name)) for name in LANES])
    )
    return (
        flags.withColumn("lanes", F.array_sort(lanes))
        .where(F.size("lanes") >= 2)
        .select("board_id", "project_key", "status", "lanes")
    )


def classify_transitions(
    transitions: DataFrame, boards: DataFrame, key: str = "project_key"
) -> DataFrame:
    """Add ``is_wip`` and ``is_done`` (never null) to every transition.

    A transition is WIP (DONE) when its upper-cased ``to_status`` is in that
    lane of its own board, found by ``key``: ``project_key`` (the board of the
    row's project) or ``board_id`` (rows already assigned to a board). Null
    statuses, null keys and keys without a board give false and false. Row
    count is unchanged.
    """
    flags = board_status_flags(boards)
    if key != "board_id":
        flags = flags.groupBy(key, "status").agg(F.max("is_wip").alias("is_wip"),
                                                 F.max("is_done").alias("is_done"))
    flags = flags.select(
        F.col(key).alias("__bk"),
        F.col("status").alias("__bs"),
        F.col("is_wip").alias("__wip"),
        F.col("is_done").alias("__done"),
    )
    joined = transitions.join(
        bounded_broadcast(flags),
        (transitions[key] == F.col("__bk"))
        & (F.upper(transitions["to_status"]) == F.col("__bs")),
        "left",
    )
    return joined.select(
        *[transitions[c] for c in transitions.columns],
        F.coalesce(F.col("__wip"), F.lit(False)).alias("is_wip"),
        F.coalesce(F.col("__done"), F.lit(False)).alias("is_done"),
    )


def wip_transitions(transitions: DataFrame, boards: DataFrame) -> DataFrame:
    """Transitions into a work-in-progress status of the row's project board."""
    return (
        classify_transitions(transitions, boards)
        .where(F.col("is_wip"))
        .select(*transitions.columns)
    )


def done_transitions(transitions: DataFrame, boards: DataFrame) -> DataFrame:
    """Transitions into a done status of the row's project board."""
    return (
        classify_transitions(transitions, boards)
        .where(F.col("is_done"))
        .select(*transitions.columns)
    )
