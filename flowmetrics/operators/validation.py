"""Status validation: every status a project's log enters must be on its board.

A status is defined for a project when some board row of that project lists
it, ignoring case, in the TODO, WIP, DONE or IGNORE lane. Only ``to_status``
is checked. A project without a board has every status undefined, and a null
status is always undefined.

These checks run over the raw log (rows with a ticket id, whether or not
their change time parses) and reduce it to one row per (project, status)
before anything meets the board table, so the only shuffle carries distinct
statuses, which are few whatever the log size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.operators.board import LANES
from flowmetrics.operators.joins import bounded_broadcast


def _with_ticket(log: DataFrame) -> DataFrame:
    return log.where(F.col("ticket_id").isNotNull())


def distinct_statuses(log: DataFrame) -> DataFrame:
    """Distinct (project_key, upper-cased to_status); nulls are values, spaces kept."""
    return (
        _with_ticket(log)
        .select("project_key", F.upper("to_status").alias("status"))
        .distinct()
    )


def defined_statuses(boards: DataFrame) -> DataFrame:
    """Distinct (project_key, upper-cased status) listed in any lane of a board."""
    return (
        boards.where(F.col("status_name").isNotNull() & F.upper("lane").isin(*LANES))
        .select("project_key", F.upper("status_name").alias("status"))
        .distinct()
    )


def undefined_statuses(log: DataFrame, boards: DataFrame) -> DataFrame:
    """Per project, observed statuses its board neither defines nor ignores.

    A left anti join on (project_key, status): a null on either side never
    matches, so null statuses and projects without a board stay undefined.
    """
    observed = distinct_statuses(log)
    defined = bounded_broadcast(defined_statuses(boards))
    return observed.join(defined, ["project_key", "status"], "left_anti")


def status_gate(log: DataFrame, boards: DataFrame) -> DataFrame:
    """Per project: passed, its sorted undefined statuses and whether a status is null."""
    observed = distinct_statuses(log)
    defined = bounded_broadcast(
        defined_statuses(boards).withColumn("__defined", F.lit(True))
    )
    flagged = observed.join(defined, ["project_key", "status"], "left")
    undefined = F.col("__defined").isNull()
    return flagged.groupBy("project_key").agg(
        (~F.max(undefined)).alias("passed"),
        F.array_sort(
            F.coalesce(
                F.collect_set(F.when(undefined, F.col("status"))),
                F.array().cast("array<string>"),
            )
        ).alias("undefined"),
        F.max(F.col("status").isNull()).alias("has_null_status"),
    )


def assert_statuses_defined(log: DataFrame, boards: DataFrame) -> None:
    """Raise ``ValueError`` naming every undefined status of every project.

    Reads the failed rows of ``status_gate``, one per project; nothing is raised
    when all statuses are defined.
    """
    failed = status_gate(log, boards).where("not passed").orderBy(F.col("project_key").asc_nulls_first())
    names = []
    for row in failed.toLocalIterator():
        missing = [None] if row["has_null_status"] else []
        names += [f"{row['project_key']}: {status}" for status in [*missing, *row["undefined"]]]
    if names:
        raise ValueError("Undefined statuses: " + ", ".join(names))


def board_coverage(log: DataFrame, boards: DataFrame) -> DataFrame:
    """Projects with log rows and/or boards: has_board, log_rows, boards."""
    log_side = _with_ticket(log).groupBy("project_key").agg(F.count(F.lit(1)).alias("log_rows"))
    board_side = boards.groupBy("project_key").agg(
        F.count_distinct("board_id").alias("boards")
    )
    return (
        log_side.join(board_side, log_side["project_key"].eqNullSafe(board_side["project_key"]), "full")
        .select(
            F.coalesce(log_side["project_key"], board_side["project_key"]).alias("project_key"),
            board_side["boards"].isNotNull().alias("has_board"),
            F.coalesce(F.col("log_rows"), F.lit(0)).cast("bigint").alias("log_rows"),
            F.coalesce(F.col("boards"), F.lit(0)).cast("bigint").alias("boards"),
        )
    )


def status_frequency(log: DataFrame) -> DataFrame:
    """Per project and upper-cased status: transitions (repeats counted) and distinct tickets."""
    return (
        _with_ticket(log)
        .groupBy("project_key", F.upper("to_status").alias("status"))
        .agg(
            F.count(F.lit(1)).alias("transitions"),
            F.count_distinct("ticket_id").alias("tickets"),
        )
    )
