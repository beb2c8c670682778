"""Work in progress: how much of it there is day by day, and how long it has been open."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.functions.weeks import elapsed_days, local_date
from flowmetrics.operators.weekly import cycle_time_percentiles


def cumulative_flow(lifecycles: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per project and day, how many tickets had started, had finished and were in progress.

    ``lifecycles`` has one row for each ticket that started, with ``project_key``,
    ``timestamp_start`` and ``timestamp_end``, null while open. Days run without gaps
    from a project's first start to its last start or finish. A ticket that finished
    before it started counts as finished from its start on, so that what is in
    progress never falls below zero.

    Tickets are counted by day before anything is shuffled. The running sums go over
    days, which grow with the calendar, not with the tickets.
    """
    start, end = local_date("timestamp_start", tz), local_date("timestamp_end", tz)
    moves = F.array(
        F.struct(start.alias("day"), F.lit(1).alias("started"), F.lit(0).alias("finished")),
        F.struct(F.when(end.isNotNull(), F.greatest(start, end)).alias("day"), F.lit(0).alias("started"), F.lit(1).alias("finished")),
    )
    changes = (
        lifecycles.select("project_key", F.inline(moves))
        .where("day is not null")
        .groupBy("project_key", "day")
        .agg(F.sum("started").alias("started"), F.sum("finished").alias("finished"))
    )
    spans = changes.groupBy("project_key").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = spans.select("project_key", F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.partitionBy("project_key").orderBy("day")
    flow = days.join(changes, ["project_key", "day"], "left").select(
        "project_key", "day", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("started", "finished")]
    )
    return flow.withColumn("in_progress", F.col("started") - F.col("finished"))


def aging_work(cycle_times: DataFrame, at: Column) -> DataFrame:
    """Open tickets with their age at the instant ``at``, and whether they are overdue.

    ``cycle_times`` has all tickets that started, finished ones too. A ticket is
    ``overdue`` if it is older than 85% of its project's finished tickets became:
    ``age`` in days exceeds ``cycletime_p85``. Both are null where a project has no
    finished ticket.
    """
    pace = cycle_time_percentiles(cycle_times).select("project_key", "cycletime_p85")
    unfinished = cycle_times.where("timestamp_end is null").select("project_key", "ticket_id", "timestamp_start")
    return (
        unfinished.withColumn("age", elapsed_days(F.col("timestamp_start"), at))
        .join(pace, "project_key", "left")
        .select("project_key", "ticket_id", "timestamp_start", "age", "cycletime_p85", (F.col("age") > F.col("cycletime_p85")).alias("overdue"))
    )
