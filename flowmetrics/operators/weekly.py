"""Weekly flow metrics: a regular, gap-filled time series per series key.

Finished tickets are grouped by the reporting week of their finish (see
``flowmetrics.functions.weeks``) and, per week, we report the exact median and
85th percentile cycle time (rounded up) and the throughput. Each series runs
from its first to its last observed week; weeks without finished tickets
appear with all three metrics null.

Plan shape: the weekly rollup is one hash aggregate on ``(series..., week)``
whose exact-percentile buffer is a map of distinct cycle-time values to
counts, merged after a map-side partial aggregate, so a week of a hot project
never sits in one task as raw rows. The spine is generated from per-series
bounds (one row per series) with ``sequence``/``explode``, and joined back on
the series and week: both sides hold one row per series and week, a table
that grows with calendar time, not with data volume.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.stats import approx_percentiles, exact_percentiles, round_up
from flowmetrics.functions.weeks import local_date
from flowmetrics.operators.lifecycle import with_week

WEEK_COLUMNS = ("startdate", "enddate")
METRIC_COLUMNS = ("cycletime_p50", "cycletime_p85", "throughput")


def ticket_weeks(
    cycle_times: DataFrame, week_starts_on: str = "sunday", tz: str = "UTC"
) -> DataFrame:
    """Finished tickets with their reporting ``startdate`` and ``enddate``."""
    done = cycle_times.where(F.col("timestamp_end").isNotNull())
    return with_week(done, "timestamp_end", week_starts_on, tz)


def weekly_observed(
    weeks: DataFrame, by: tuple[str, ...] = ("project_key",), approx: bool = False
) -> DataFrame:
    """Weekly rollup of ticket weeks: only weeks with at least one finished ticket."""
    by = tuple(by)
    pct = approx_percentiles("cycletime") if approx else exact_percentiles("cycletime")
    return (
        weeks.groupBy(*by, "startdate")
        .agg(pct.alias("__pct"), F.count("ticket_id").alias("throughput"))
        .select(
            *by,
            "startdate",
            F.date_add("startdate", 6).alias("enddate"),
            round_up(F.col("__pct")[0]).alias("cycletime_p50"),
            round_up(F.col("__pct")[1]).alias("cycletime_p85"),
            "throughput",
        )
    )


def series_bounds_of(weeks: DataFrame, by: tuple[str, ...] = ("project_key",)) -> DataFrame:
    """Per series: first and last observed week."""
    return weeks.groupBy(*by).agg(
        F.min("startdate").alias("first_week"), F.max("startdate").alias("last_week")
    )


def spine_of(bounds: DataFrame, by: tuple[str, ...] = ("project_key",)) -> DataFrame:
    """Every Monday from ``first_week`` to ``last_week`` per series, with enddate."""
    monday = F.explode(
        F.sequence(F.col("first_week"), F.col("last_week"), F.expr("INTERVAL 7 DAYS"))
    )
    return bounds.select(*by, monday.alias("startdate")).withColumn(
        "enddate", F.date_add("startdate", 6)
    )


def gap_fill(
    spine: DataFrame, observed: DataFrame, by: tuple[str, ...], metrics: tuple[str, ...] = METRIC_COLUMNS
) -> DataFrame:
    """Left join of the spine to observed weeks; empty weeks get null ``metrics``.

    Series keys are compared null-safely, so a null key (an issue type that
    was never set, say) is a series of its own.
    """
    o = observed.select(
        *[F.col(c).alias(f"__o_{c}") for c in by],
        F.col("startdate").alias("__o_startdate"),
        *metrics,
    )
    on = reduce(
        lambda a, b: a & b,
        [spine[c].eqNullSafe(o[f"__o_{c}"]) for c in by]
        + [spine["startdate"] == o["__o_startdate"]],
    )
    return spine.join(o, on, "left").select(
        *[spine[c] for c in by], spine["startdate"], spine["enddate"], *metrics
    )


def weekly_metrics(
    cycle_times: DataFrame,
    by: tuple[str, ...] | list[str] = ("project_key",),
    week_starts_on: str = "sunday",
    tz: str = "UTC",
    approx: bool = False,
) -> DataFrame:
    """Gap-filled weekly p50, p85 and throughput per series ``by``.

    ``cycle_times`` needs ``ticket_id, timestamp_end, cycletime`` and the
    ``by`` columns. ``by=()`` is one series over everything. Columns: ``by...,
    startdate, enddate, cycletime_p50, cycletime_p85, throughput``.
    """
    by = tuple(by)
    weeks = ticket_weeks(cycle_times, week_starts_on, tz).select(
        *by, "ticket_id", "cycletime", "startdate"
    )
    observed = weekly_observed(weeks, by, approx)
    spine = spine_of(series_bounds_of(observed, by), by)
    return gap_fill(spine, observed, by)


def week_spine(cycle_times: DataFrame, by=("project_key",), week_starts_on="sunday", tz="UTC"):
    """Every reporting week of each series between its first and last finish week."""
    by = tuple(by)
    weeks = ticket_weeks(cycle_times, week_starts_on, tz)
    return spine_of(series_bounds_of(weeks, by), by)


def series_bounds(cycle_times: DataFrame, by=("project_key",), week_starts_on="sunday", tz="UTC"):
    """First and last finish week per series, weeks between them and empty weeks."""
    by = tuple(by)
    weeks = ticket_weeks(cycle_times, week_starts_on, tz)
    agg = weeks.groupBy(*by).agg(
        F.min("startdate").alias("first_week"),
        F.max("startdate").alias("last_week"),
        F.count_distinct("startdate").alias("__observed"),
    )
    n_weeks = (F.datediff("last_week", "first_week") / F.lit(7)).cast("bigint") + F.lit(1)
    return agg.select(
        *by,
        "first_week",
        "last_week",
        n_weeks.alias("weeks"),
        (n_weeks - F.col("__observed")).alias("empty_weeks"),
    )


def throughput_histogram(weekly: DataFrame, by=("project_key",)) -> DataFrame:
    """Per series and weekly throughput value (null for empty weeks): number of weeks."""
    return weekly.groupBy(*by, "throughput").agg(F.count(F.lit(1)).alias("weeks"))


def cycle_time_percentiles(cycle_times: DataFrame, by=("project_key",), approx=False):
    """Finished tickets and their whole-history p50/p85 cycle time per series."""
    pct = approx_percentiles("cycletime") if approx else exact_percentiles("cycletime")
    return (
        cycle_times.where(F.col("timestamp_end").isNotNull())
        .groupBy(*by)
        .agg(F.count("ticket_id").alias("tickets"), pct.alias("__pct"))
        .select(
            *by,
            "tickets",
            round_up(F.col("__pct")[0]).alias("cycletime_p50"),
            round_up(F.col("__pct")[1]).alias("cycletime_p85"),
        )
    )


def cycle_time_histogram(cycle_times: DataFrame, by=("project_key",)) -> DataFrame:
    """Per series and cycle-time value: the number of finished tickets."""
    return (
        cycle_times.where(F.col("timestamp_end").isNotNull())
        .groupBy(*by, "cycletime")
        .agg(F.count(F.lit(1)).alias("tickets"))
    )


def cycle_time_scatter(cycle_times: DataFrame, by=("project_key",), tz: str = "UTC"):
    """Finish date against cycle time for every finished ticket."""
    return cycle_times.where(F.col("timestamp_end").isNotNull()).select(
        *by, "ticket_id", local_date("timestamp_end", tz).alias("finish_date"), "cycletime"
    )
