"""Ticket lifecycles: when work started and finished, and the cycle time.

A ticket is a ``(project_key, ticket_id)`` pair. Its start is its earliest
transition into a work-in-progress status and its end its latest transition
into a done status, found independently: rework, time back in the backlog and
reopening all stay inside the cycle, and a ticket that reopened ends at its
last DONE. A ticket that never entered WIP has no lifecycle even if done.

Every per-ticket table here is one conditional aggregate over the classified
transitions, grouped on the ticket. Spark aggregates partially before the
shuffle, so a ticket with millions of transitions (a bot-driven tracker, say)
reaches the reducer as one partial row per map task, never as one huge group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.weeks import elapsed_days, local_date, week_start
from flowmetrics.operators.board import classify_transitions

TICKET = ("project_key", "ticket_id")


def ticket_start(transitions: DataFrame, boards: DataFrame) -> DataFrame:
    """Earliest WIP entry per ticket that ever entered WIP."""
    flagged = classify_transitions(transitions, boards).where(F.col("is_wip"))
    return flagged.groupBy(*TICKET).agg(F.min("changed_at").alias("timestamp_start"))


def ticket_end(transitions: DataFrame, boards: DataFrame) -> DataFrame:
    """Latest DONE entry per ticket that ever entered DONE, WIP or not."""
    flagged = classify_transitions(transitions, boards).where(F.col("is_done"))
    return flagged.groupBy(*TICKET).agg(F.max("changed_at").alias("timestamp_end"))


def ticket_lifecycle(
    transitions: DataFrame, boards: DataFrame, key: str = "project_key"
) -> DataFrame:
    """Start and end (null while open) of every ticket that entered WIP.

    One aggregate with conditional ``min``/``max`` in place of a join of
    starts to ends: one shuffle on the ticket key instead of two plus a join.
    Tickets are ``(key, ticket_id)``; ``key`` also picks the board.
    """
    flagged = classify_transitions(transitions, boards, key).where(
        F.col("is_wip") | F.col("is_done")
    )
    ts = F.col("changed_at")
    return (
        flagged.groupBy(key, "ticket_id")
        .agg(
            F.min(F.when(F.col("is_wip"), ts)).alias("timestamp_start"),
            F.max(F.when(F.col("is_done"), ts)).alias("timestamp_end"),
        )
        .where(F.col("timestamp_start").isNotNull())
    )


def with_cycle_time(lifecycle: DataFrame) -> DataFrame:
    """Add ``cycletime``: elapsed days from start to end, rounded up; null while open."""
    return lifecycle.withColumn(
        "cycletime", elapsed_days("timestamp_start", "timestamp_end")
    )


def cycle_time(
    transitions: DataFrame, boards: DataFrame, key: str = "project_key"
) -> DataFrame:
    """Lifecycle of every started ticket plus its cycle time in days."""
    return with_cycle_time(ticket_lifecycle(transitions, boards, key))


def finished(cycle_times: DataFrame) -> DataFrame:
    """Cycle-time rows of finished tickets only."""
    return cycle_times.where(F.col("timestamp_end").isNotNull())


def open_tickets(transitions: DataFrame, boards: DataFrame) -> DataFrame:
    """Started tickets with no DONE entry yet."""
    return (
        ticket_lifecycle(transitions, boards)
        .where(F.col("timestamp_end").isNull())
        .select(*TICKET, "timestamp_start")
    )


def done_without_wip(transitions: DataFrame, boards: DataFrame) -> DataFrame:
    """Tickets that reached DONE but never WIP, with first and last DONE times."""
    flagged = classify_transitions(transitions, boards).where(
        F.col("is_wip") | F.col("is_done")
    )
    ts = F.col("changed_at")
    return (
        flagged.groupBy(*TICKET)
        .agg(
            F.max("is_wip").alias("__any_wip"),
            F.min(F.when(F.col("is_done"), ts)).alias("first_done"),
            F.max(F.when(F.col("is_done"), ts)).alias("last_done"),
        )
        .where(~F.col("__any_wip"))
        .select(*TICKET, "first_done", "last_done")
    )


def negative_cycle_times(transitions: DataFrame, boards: DataFrame) -> DataFrame:
    """Finished tickets whose last DONE precedes their first WIP."""
    return cycle_time(transitions, boards).where(
        F.col("timestamp_end") < F.col("timestamp_start")
    )


def reopened_tickets(transitions: DataFrame, boards: DataFrame) -> DataFrame:
    """Tickets with a WIP entry strictly after their first DONE entry.

    Only the latest WIP time is needed to decide, so this is one aggregate.
    ``done_entries`` counts distinct DONE instants, so repeated rows count once.
    """
    flagged = classify_transitions(transitions, boards).where(
        F.col("is_wip") | F.col("is_done")
    )
    ts = F.col("changed_at")
    return (
        flagged.groupBy(*TICKET)
        .agg(
            F.max(F.when(F.col("is_wip"), ts)).alias("__last_wip"),
            F.min(F.when(F.col("is_done"), ts)).alias("first_done"),
            F.max(F.when(F.col("is_done"), ts)).alias("last_done"),
            F.count_distinct(F.when(F.col("is_done"), ts)).alias("done_entries"),
        )
        .where(F.col("__last_wip") > F.col("first_done"))
        .select(*TICKET, "first_done", "last_done", "done_entries")
    )


def with_week(
    df: DataFrame, ts: str = "timestamp_end", week_starts_on: str = "sunday", tz: str = "UTC"
) -> DataFrame:
    """Add the reporting week ``startdate``/``enddate`` of instant column ``ts``."""
    start = week_start(local_date(ts, tz), week_starts_on)
    return df.withColumn("startdate", start).withColumn(
        "enddate", F.date_add(F.col("startdate"), 6)
    )


def ticket_week(
    transitions: DataFrame, boards: DataFrame, week_starts_on: str = "sunday", tz: str = "UTC"
) -> DataFrame:
    """Reporting week of every finished ticket."""
    done = finished(ticket_lifecycle(transitions, boards))
    return with_week(done, "timestamp_end", week_starts_on, tz).select(
        *TICKET, "timestamp_end", "startdate", "enddate"
    )


def lifecycle_summary(transitions: DataFrame, boards: DataFrame) -> DataFrame:
    """Per project: tickets, started, finished, still open, done without WIP, negative.

    All counts come from one per-ticket aggregate followed by one per-project
    aggregate; the second shuffle carries one row per ticket.
    """
    flagged = classify_transitions(transitions, boards)
    ts = F.col("changed_at")
    per_ticket = flagged.groupBy(*TICKET).agg(
        F.min(F.when(F.col("is_wip"), ts)).alias("start"),
        F.max(F.when(F.col("is_done"), ts)).alias("end"),
    )
    started = F.col("start").isNotNull()
    ended = F.col("end").isNotNull()

    def count_if(cond):
        return F.count(F.when(cond, F.lit(1)))

    return per_ticket.groupBy("project_key").agg(
        F.count("ticket_id").alias("tickets"),
        count_if(started).alias("started"),
        count_if(started & ended).alias("finished"),
        count_if(started & ~ended).alias("still_open"),
        count_if(~started & ended).alias("done_without_wip"),
        count_if(started & ended & (F.col("end") < F.col("start"))).alias("negative"),
    )
