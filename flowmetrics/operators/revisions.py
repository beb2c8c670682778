"""How far published weekly metrics have moved since their week closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.functions.weeks import elapsed_days, local_date
from flowmetrics.operators.board import classify_transitions
from flowmetrics.operators.lifecycle import TICKET
from flowmetrics.operators.weekly import METRIC_COLUMNS, ticket_weeks, weekly_observed

REPORTED = {"cycletime_p50": "reported_p50", "cycletime_p85": "reported_p85", "throughput": "reported_throughput"}


def lifecycles_over_time(transitions: DataFrame, boards: DataFrame) -> DataFrame:
    """What was known of each ticket at the Sundays on which that changed.

    ``transitions`` has the instant ``loaded_at`` at which each row became known.
    Returns, for each ticket that had started and finished, ``timestamp_start`` and
    ``timestamp_end`` as known from ``known_from`` until before ``known_until``, two
    Sundays at 0:00 UTC. The latter is null for the latest knowledge.

    Changes are reduced to one row for each ticket and week before they are shuffled,
    so a ticket has no more rows than there are weeks.
    """
    flagged = classify_transitions(transitions, boards).where("is_wip or is_done")
    # The first Sunday that begins after the row was loaded.
    sunday = F.next_day(local_date("loaded_at"), "Sunday")
    at = F.col("changed_at")
    loaded = flagged.groupBy(*TICKET, sunday.alias("known_from")).agg(
        F.min(F.when(F.col("is_wip"), at)).alias("start"), F.max(F.when(F.col("is_done"), at)).alias("end")
    )
    order = Window.partitionBy(*TICKET).orderBy("known_from")
    known = loaded.select(
        *TICKET,
        "known_from",
        F.lead("known_from").over(order).alias("known_until"),
        F.min("start").over(order).alias("timestamp_start"),
        F.max("end").over(order).alias("timestamp_end"),
    )
    return known.where("timestamp_start is not null and timestamp_end is not null")


def weekly_report_revisions(transitions: DataFrame, boards: DataFrame) -> DataFrame:
    """Each week's metrics as they are and as they were when the week closed.

    A week closes on its ``enddate`` at 0:00 UTC. Its reported values take in what was
    loaded before, with the boards as they are now. There is one row for each project
    and week in which a ticket finished by either reading; a reading without any has
    throughput 0 and null percentiles.
    """
    known = ticket_weeks(lifecycles_over_time(transitions, boards)).withColumn("cycletime", elapsed_days("timestamp_start", "timestamp_end"))
    at_close = (F.col("known_from") <= F.col("enddate")) & (F.col("known_until").isNull() | (F.col("enddate") < F.col("known_until")))
    reported = weekly_observed(known.where(at_close)).withColumnsRenamed(REPORTED)
    current = weekly_observed(known.where("known_until is null"))
    both = reported.join(current, ["project_key", "startdate", "enddate"], "full")
    throughputs = {c: F.coalesce(c, F.lit(0)) for c in ("reported_throughput", "throughput")}
    return both.withColumns(throughputs).select("project_key", "startdate", "enddate", *REPORTED.values(), *METRIC_COLUMNS)
