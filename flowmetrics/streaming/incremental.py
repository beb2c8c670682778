"""Weekly metrics refreshed in increments of newly loaded status-log rows.

Each run takes the rows loaded after the previous run's high-water mark (up
to the latest ``loaded_at`` present when the run starts), folds them into the
lifecycles of the tickets they touch, and recomputes the weeks those tickets
leave or enter. A lifecycle is a min and a max, so merging the old lifecycle
with the new rows' partial aggregate is exact without re-reading old rows.

State lives under one folder: ``lifecycles`` and ``weekly`` version logs
and a ``runs`` table of committed runs with their high-water marks. A run
commits by writing its ``runs`` row last; a run that failed before that is
simply run again under the same number and overwrites its partial output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmetrics.streaming import tables
from flowmetrics.streaming.lifecycle import (
    KEY,
    LIFECYCLE_SCHEMA,
    lifecycle_updates,
    with_cycle_time,
)
from flowmetrics.streaming.metrics import WEEK_KEY, WEEKLY_SCHEMA, published_weekly, weekly_corrections

RUNS_SCHEMA = T.StructType(
    [T.StructField("run", T.LongType()), T.StructField("high_water", T.TimestampType())]
)


def _last_run(spark: SparkSession, state_dir: str):
    runs = spark.read.schema(RUNS_SCHEMA).parquet(f"{state_dir}/runs")
    row = runs.orderBy(F.col("run").desc()).limit(1).collect()
    return (row[0]["run"], row[0]["high_water"]) if row else (-1, None)


def refresh_weekly_metrics(log: DataFrame, boards: DataFrame, state_dir: str) -> int:
    """Fold rows loaded since the last run into the weekly table; returns the run number."""
    spark = log.sparkSession
    for name, schema in (("lifecycles", LIFECYCLE_SCHEMA), ("weekly", WEEKLY_SCHEMA)):
        tables.ensure_table(spark, f"{state_dir}/{name}", schema)
    spark.createDataFrame([], RUNS_SCHEMA).write.mode("append").parquet(f"{state_dir}/runs")
    last, high_water = _last_run(spark, state_dir)
    fresh = log if high_water is None else log.where(F.col("loaded_at") > F.lit(high_water))
    (top,) = fresh.agg(F.max("loaded_at")).first()
    if top is None:
        return last
    run = last + 1
    increment = fresh.where(F.col("loaded_at") <= F.lit(top))
    partial = lifecycle_updates(increment, boards)
    old = current_lifecycles_all(spark, state_dir, last).join(
        partial.select(*KEY), list(KEY), "left_semi"
    )
    merged = (
        partial.alias("n")
        .join(old.alias("o"), list(KEY), "left")
        .select(
            *KEY,
            F.least("n.timestamp_start", "o.timestamp_start").alias("timestamp_start"),
            F.greatest("n.timestamp_end", "o.timestamp_end").alias("timestamp_end"),
        )
    )
    tables.write_version(
        with_cycle_time(merged).select(*LIFECYCLE_SCHEMA.fieldNames()),
        f"{state_dir}/lifecycles",
        run,
    )
    changed = tables.read_versions(spark, f"{state_dir}/lifecycles", LIFECYCLE_SCHEMA).where(
        F.col(tables.VERSION) == F.lit(run)
    ).select(*LIFECYCLE_SCHEMA.fieldNames())
    corrections = weekly_corrections(spark, state_dir, changed, run)
    tables.write_version(corrections, f"{state_dir}/weekly", run, deleted="__gone")
    spark.createDataFrame([(run, top)], RUNS_SCHEMA).write.mode("append").parquet(f"{state_dir}/runs")
    # Only committed runs have snapshots, as a failed one may be repeated with further rows.
    tables.snapshot_if_due(spark, f"{state_dir}/lifecycles", LIFECYCLE_SCHEMA, KEY, run)
    tables.snapshot_if_due(spark, f"{state_dir}/weekly", WEEKLY_SCHEMA, WEEK_KEY, run)
    return run


def current_lifecycles_all(spark: SparkSession, state_dir: str, upto: int) -> DataFrame:
    """Latest lifecycle rows up to run ``upto``, including tickets not yet started."""
    return tables.latest(spark, f"{state_dir}/lifecycles", LIFECYCLE_SCHEMA, KEY, upto)


def weekly_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The gap-filled weekly table as of the last committed run."""
    last, _ = _last_run(spark, state_dir)
    return published_weekly(spark, state_dir, last)
