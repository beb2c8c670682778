"""Weekly lead times: how long finished issues took from their creation, and how long they waited before work began."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.stats import exact_percentiles, round_up
from flowmetrics.functions.timestamps import with_change_time
from flowmetrics.functions.weeks import elapsed_days
from flowmetrics.operators.weekly import gap_fill, series_bounds_of, spine_of, ticket_weeks
from flowmetrics.plans.reports import gated_lifecycles
from flowmetrics.sources.readers import flatten_changelog
from flowmetrics.sources.sinks import write_report

METRICS = ("leadtime_p50", "leadtime_p85", "waittime_p50", "waittime_p85")


def creation_times(issues: DataFrame) -> DataFrame:
    """When each issue was created, ``created_at``, by the earliest readable time on any page: ``project_key, ticket_id, created_at``."""
    named = issues.select(F.col("fields.project").alias("project_key"), F.col("key").alias("ticket_id"), F.col("fields.created").alias("created"))
    return with_change_time(named, "created", "at").groupBy("project_key", "ticket_id").agg(F.min("at").alias("created_at"))


def weekly_lead_times(cycle_times: DataFrame, created: DataFrame) -> DataFrame:
    """Median and 85th percentile of lead and waiting times by project and week of the finish.

    Times are in days, rounded up; negative ones are kept. Tickets without a creation
    time only make their week appear. Weeks between a project's first and last have
    null metrics.
    """
    timed = ticket_weeks(cycle_times).join(created, ["project_key", "ticket_id"], "left")
    timed = timed.withColumn("lead", elapsed_days("created_at", "timestamp_end")).withColumn("wait", elapsed_days("created_at", "timestamp_start"))
    observed = timed.groupBy("project_key", "startdate").agg(exact_percentiles("lead").alias("lead"), exact_percentiles("wait").alias("wait"))
    values = [round_up(F.col(c)[i]).alias(m) for m, (c, i) in zip(METRICS, [("lead", 0), ("lead", 1), ("wait", 0), ("wait", 1)], strict=True)]
    by = ("project_key",)
    return gap_fill(spine_of(series_bounds_of(observed, by), by), observed.select("project_key", "startdate", *values), by, METRICS)


def lead_time_report(issues: DataFrame, boards: DataFrame, out_dir: str) -> DataFrame:
    """Weekly lead times from saved issue pages, for projects whose statuses are all on their board.

    Rejected projects are written under ``out_dir`` before any metric, and the report
    by project and week after it.
    """
    _, cycle_times = gated_lifecycles(flatten_changelog(issues), boards, out_dir)
    write_report(weekly_lead_times(cycle_times, creation_times(issues)), f"{out_dir}/lead_times", ["project_key", "startdate"])
    return issues.sparkSession.read.parquet(f"{out_dir}/lead_times")
