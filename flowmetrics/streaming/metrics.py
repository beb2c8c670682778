"""Weekly series and trailing metrics kept current from the lifecycle stream.

After each micro-batch has written its changed tickets, only what they can
affect is recomputed, from the current lifecycle table:

* weekly: the (project, week) pairs of every changed ticket's old end and new
  end. A week that loses its last ticket is written as a deletion; the gap
  fill over each project's first and last observed week happens when the
  published table is read, so moving series bounds need no rewrite.
* trailing metrics: a ticket's frame is the lookback before its end, so a
  ticket ending at ``e`` (old or new) can change the rows of tickets ending in
  ``[e, e + lookback]``. Time is cut into lookback-long buckets; the rows of
  the buckets holding ``e`` and ``e + lookback`` are recomputed, from those
  buckets and the one before each. Buckets are equi-join keys, so no range
  join or per-project scan is needed, however many tickets changed.

The weeks and buckets to recompute are found once for each micro-batch and
written, as several steps read them.

Recomputed rows replace earlier ones (version-log upserts), which also makes
a replayed batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmetrics.functions.weeks import MICROS_PER_DAY
from flowmetrics.operators import weekly as wk
from flowmetrics.operators.joins import bounded_broadcast
from flowmetrics.operators.rolling import rolling_metrics
from flowmetrics.streaming import tables
from flowmetrics.streaming.lifecycle import KEY, current_lifecycles, run_lifecycle_stream

WEEK_KEY = ("project_key", "startdate")
WEEKLY_SCHEMA = T.StructType(
    [
        T.StructField("project_key", T.StringType()),
        T.StructField("startdate", T.DateType()),
        T.StructField("enddate", T.DateType()),
        T.StructField("cycletime_p50", T.LongType()),
        T.StructField("cycletime_p85", T.LongType()),
        T.StructField("throughput", T.LongType()),
    ]
)
ROLLING_SCHEMA = T.StructType(
    [
        T.StructField("project_key", T.StringType()),
        T.StructField("ticket_id", T.StringType()),
        T.StructField("timestamp_start", T.TimestampType()),
        T.StructField("timestamp_end", T.TimestampType()),
        T.StructField("cycletime", T.LongType()),
        T.StructField("median_cycletime", T.LongType()),
        T.StructField("p85_cycletime", T.LongType()),
        T.StructField("throughput", T.LongType()),
    ]
)


def _before_and_after(spark: SparkSession, out_dir: str, changed: DataFrame, batch_id: int):
    """Changed tickets as they were before batch ``batch_id`` and as they are now."""
    keys = changed.select(*KEY).distinct()
    before = current_lifecycles(spark, out_dir, batch_id - 1).join(keys, list(KEY), "left_semi")
    after = changed.where(F.col("timestamp_start").isNotNull())
    return before, after


def _written_once(spark: SparkSession, df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """``df`` written as version ``batch_id`` of ``path`` and read back, so that later reads don't compute it again."""
    tables.write_version(df, path, batch_id)
    rows = tables.read_versions(spark, path, df.schema)
    return rows.where(F.col(tables.VERSION) == F.lit(int(batch_id))).select(*df.columns)


def weekly_corrections(spark: SparkSession, out_dir: str, changed: DataFrame, batch_id: int) -> DataFrame:
    """Recomputed rows (or deletions) of the weeks the changed tickets leave or enter."""
    before, after = _before_and_after(spark, out_dir, changed, batch_id)
    touched = (
        wk.ticket_weeks(before).select(*WEEK_KEY)
        .unionByName(wk.ticket_weeks(after).select(*WEEK_KEY))
        .distinct()
    )
    affected = _written_once(spark, touched, f"{out_dir}/weekly-touched", batch_id)
    current = wk.ticket_weeks(current_lifecycles(spark, out_dir, batch_id))
    tickets = current.join(bounded_broadcast(affected), list(WEEK_KEY), "left_semi")
    observed = wk.weekly_observed(tickets.select("project_key", "ticket_id", "cycletime", "startdate"))
    return affected.join(observed, list(WEEK_KEY), "left").select(
        "project_key",
        "startdate",
        F.date_add("startdate", 6).alias("enddate"),
        "cycletime_p50",
        "cycletime_p85",
        "throughput",
        F.col("throughput").isNull().alias("__gone"),
    )


def run_weekly_metrics_stream(stream: DataFrame, boards: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Lifecycle stream plus weekly corrections into ``out_dir/weekly``."""
    spark = stream.sparkSession
    path = f"{out_dir}/weekly"
    tables.ensure_table(spark, path, WEEKLY_SCHEMA)

    def after(changed: DataFrame, batch_id: int) -> None:
        rows = weekly_corrections(spark, out_dir, changed, batch_id)
        tables.write_version(rows, path, batch_id, deleted="__gone")
        tables.snapshot_if_due(spark, path, WEEKLY_SCHEMA, WEEK_KEY, batch_id)

    run_lifecycle_stream(stream, boards, out_dir, checkpoint, after)


def published_weekly(spark: SparkSession, out_dir: str, upto: int | None = None) -> DataFrame:
    """The gap-filled weekly table: observed weeks plus null rows between them."""
    observed = tables.latest(spark, f"{out_dir}/weekly", WEEKLY_SCHEMA, WEEK_KEY, upto)
    by = ("project_key",)
    return wk.gap_fill(wk.spine_of(wk.series_bounds_of(observed, by), by), observed, by)


def _bucket(ts: str, lookback_us: int):
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(lookback_us))


def rolling_corrections(
    spark: SparkSession, out_dir: str, changed: DataFrame, batch_id: int, lookback_days: float = 7
) -> DataFrame:
    """Recomputed trailing metrics of every ticket whose frame a changed ticket enters or leaves."""
    lookback_us = int(round(lookback_days * MICROS_PER_DAY))
    before, after = _before_and_after(spark, out_dir, changed, batch_id)
    ends = (
        before.select("project_key", "timestamp_end")
        .unionByName(after.select("project_key", "timestamp_end"))
        .where(F.col("timestamp_end").isNotNull())
    )
    start = _bucket("timestamp_end", lookback_us)
    reach = F.floor((F.unix_micros("timestamp_end") + F.lit(lookback_us)) / F.lit(lookback_us))
    touched = ends.select(
        "project_key", F.explode(F.array_distinct(F.array(start, reach))).alias("__b")
    ).distinct()
    kept = _written_once(spark, touched, f"{out_dir}/rolling-touched", batch_id)
    inputs = kept.select("project_key", F.explode(F.array(F.col("__b"), F.col("__b") - 1)).alias("__b")).distinct()
    finished = current_lifecycles(spark, out_dir, batch_id).where(F.col("timestamp_end").isNotNull())
    with_bucket = finished.withColumn("__b", _bucket("timestamp_end", lookback_us))
    frame_rows = with_bucket.join(bounded_broadcast(inputs), ["project_key", "__b"], "left_semi")
    metrics = rolling_metrics(frame_rows.drop("__b"), ("project_key",), lookback_days)
    return (
        metrics.withColumn("__b", _bucket("timestamp_end", lookback_us))
        .join(bounded_broadcast(kept), ["project_key", "__b"], "left_semi")
        .select(*ROLLING_SCHEMA.fieldNames())
    )


def run_rolling_metrics_stream(
    stream: DataFrame, boards: DataFrame, out_dir: str, checkpoint: str, lookback_days: float = 7
) -> None:
    """Lifecycle stream plus trailing-metric corrections into ``out_dir/rolling``."""
    spark = stream.sparkSession
    path = f"{out_dir}/rolling"
    tables.ensure_table(spark, path, ROLLING_SCHEMA)

    def after(changed: DataFrame, batch_id: int) -> None:
        tables.write_version(rolling_corrections(spark, out_dir, changed, batch_id, lookback_days), path, batch_id)
        tables.snapshot_if_due(spark, path, ROLLING_SCHEMA, KEY, batch_id)

    run_lifecycle_stream(stream, boards, out_dir, checkpoint, after)


def published_rolling(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current trailing metrics of every finished ticket."""
    return tables.latest(spark, f"{out_dir}/rolling", ROLLING_SCHEMA, KEY)
