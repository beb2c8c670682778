"""Continuous ingest of the landing status log into a transition table.

Each micro-batch is split once into parsed transitions and quarantined rows
(no ticket id, or a change time that is missing or does not parse), and both
are written as that batch's partition. A replayed batch overwrites its own
partition, so after any stop and restart every landed row is in exactly one
of the two tables exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.functions.timestamps import with_change_time
from flowmetrics.streaming.sources import run_available

TRANSITION_COLUMNS = ("ticket_id", "project_key", "from_status", "to_status", "changed_at", "loaded_at")
_TS = "__changed_at_parsed"


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def ingest_transitions(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Append parsed transitions to ``out_dir/transitions``, bad rows to ``out_dir/quarantine``."""

    def batch(df: DataFrame, batch_id: int) -> None:
        parsed = with_change_time(df, "changed_at", _TS).persist()
        good = F.col("ticket_id").isNotNull() & F.col(_TS).isNotNull()
        _write_batch(
            parsed.where(good).withColumn("changed_at", F.col(_TS)).select(*TRANSITION_COLUMNS),
            f"{out_dir}/transitions",
            batch_id,
        )
        _write_batch(
            parsed.where(~good).drop(_TS).withColumn(
                "reason",
                F.when(F.col("ticket_id").isNull(), F.lit("no_ticket_id")).otherwise(
                    F.lit("unparseable_time")
                ),
            ),
            f"{out_dir}/quarantine",
            batch_id,
        )
        parsed.unpersist()

    run_available(stream.writeStream.foreachBatch(batch), checkpoint)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ingested transition table."""
    schema = (
        "ticket_id string, project_key string, from_status string, to_status string, "
        "changed_at timestamp, loaded_at timestamp, batch_id bigint"
    )
    return spark.read.schema(schema).parquet(f"{out_dir}/transitions").select(*TRANSITION_COLUMNS)
