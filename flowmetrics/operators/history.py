"""Breaks in tickets' histories: changes that don't start where the ticket was last left.

They are a sign of lost or misdated changes, which distort cycle times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.functions.weeks import MICROS_PER_DAY

TICKET = ("source", "ticket_id")


def history_breaks(transitions: DataFrame) -> DataFrame:
    """Changes from another status than those that their ticket was last left in.

    ``transitions`` has ``source, ticket_id, from_status, to_status, changed_at``; a
    ticket is a pair of the first two. Statuses are compared in upper case. A change
    fits if its ``from_status`` is null, is one that a change at the latest earlier
    instant led to, or one that another change at its own instant led to. A ticket's
    first changes always fit, and repeated rows count once.

    Returns ``source, ticket_id, changed_at, from_status, to_status`` of the changes
    that don't fit, and ``left_in``, the sorted statuses that the ticket was left in.

    A ticket's days are looked at apart. Each begins with what the ticket's day before
    left, so a ticket with very many changes is spread over as many tasks as days.
    Changes are shuffled once, by ticket and day. After that only what each day left
    is shuffled, to reach the ticket's next day.
    """
    statuses = F.upper("from_status").alias("from"), F.upper("to_status").alias("to")
    day = F.floor(F.unix_micros("changed_at") / MICROS_PER_DAY)
    instants = (
        transitions.select(*TICKET, day.alias("day"), "changed_at", *statuses)
        .repartition(*TICKET, "day")
        .groupBy(*TICKET, "day", "changed_at")
        .agg(F.collect_set(F.struct("from", "to")).alias("changes"))
        .withColumn("left_in", F.array_sort(F.array_distinct(F.filter(F.col("changes.to"), lambda s: s.isNotNull()))))
    )
    days = instants.groupBy(*TICKET, "day").agg(F.max_by("left_in", "changed_at").alias("left_in"))
    following = F.lead("day").over(Window.partitionBy(*TICKET).orderBy("day"))
    opening = days.select(*TICKET, following.alias("day"), "left_in").where("day is not null").repartition(*TICKET, "day")
    in_order = Window.partitionBy(*TICKET, "day").orderBy(F.asc_nulls_first("changed_at"))
    steps = instants.unionByName(opening, allowMissingColumns=True).withColumn("before", F.lag("left_in").over(in_order))

    each = steps.where(F.col("before").isNotNull() & F.col("changes").isNotNull()).select(
        *TICKET, "changed_at", F.explode("changes").alias("change"), "changes", F.col("before").alias("left_in")
    )
    start = F.col("change.from")
    meanwhile = F.exists("changes", lambda c: (c["to"] == start) & ~c.eqNullSafe(F.col("change")))
    fits = start.isNull() | F.array_contains("left_in", start) | F.coalesce(meanwhile, F.lit(False))
    return each.where(~fits).select(*TICKET, "changed_at", start.alias("from_status"), F.col("change.to").alias("to_status"), "left_in")
