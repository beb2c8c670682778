"""Alerts for statuses that a project's board does not define or ignore.

The stream is reduced to (project_key, upper-cased to_status) pairs with the
earliest ``loaded_at`` seen, a streaming aggregation whose state is one row
per distinct pair: small, since statuses are few. Each micro-batch checks
the pairs it touched against the boards and appends those that are undefined
and not yet alerted. A replayed batch rewrites only its own partition and
checks against earlier batches alone, so no alert is ever repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmetrics.operators.joins import bounded_broadcast
from flowmetrics.operators.validation import defined_statuses
from flowmetrics.streaming import tables
from flowmetrics.streaming.sources import run_available

ALERT_KEY = ("project_key", "status")
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("project_key", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("first_loaded_at", T.TimestampType()),
    ]
)


def status_sightings(stream: DataFrame) -> DataFrame:
    """Streaming (project_key, upper-cased status) pairs with their first loaded_at."""
    return (
        stream.where(F.col("ticket_id").isNotNull())
        .groupBy("project_key", F.upper("to_status").alias("status"))
        .agg(F.min("loaded_at").alias("first_loaded_at"))
    )


def run_undefined_status_alerts(stream: DataFrame, boards: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Append each newly seen undefined (project, status) pair once to ``out_dir/alerts``."""
    spark = stream.sparkSession
    path = f"{out_dir}/alerts"
    tables.ensure_table(spark, path, ALERT_SCHEMA)
    defined = bounded_broadcast(defined_statuses(boards))

    def batch(seen: DataFrame, batch_id: int) -> None:
        earlier = tables.read_versions(spark, path, ALERT_SCHEMA).where(
            F.col(tables.VERSION) < F.lit(int(batch_id))
        )
        fresh = (
            seen.join(defined, list(ALERT_KEY), "left_anti")
            .join(earlier.select(*ALERT_KEY), [seen[c].eqNullSafe(earlier[c]) for c in ALERT_KEY], "left_anti")
            .select(*ALERT_SCHEMA.fieldNames())
        )
        tables.write_version(fresh, path, batch_id)

    updates = status_sightings(stream)
    run_available(updates.writeStream.outputMode("update").foreachBatch(batch), checkpoint)


def alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every alert raised so far."""
    return tables.read_versions(spark, path_of(out_dir), ALERT_SCHEMA).select(*ALERT_SCHEMA.fieldNames())


def path_of(out_dir: str) -> str:
    return f"{out_dir}/alerts"
