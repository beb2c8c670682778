"""Compaction of an append-only log of lifecycle versions.

A long-running stream appends a row for every ticket and batch that touched it, and
a batch that is run again appends its rows once more. Readers want one row a
ticket: that of the highest version and, among its copies, the one written last.
``compact`` writes these rows as a snapshot beside the log, which stays as it is.
Readers switch to the snapshot once it is complete and listed; from then on they
read it and what the log has gained since. A run that fails before that leaves
files that nobody reads, and the log or the snapshot before it stays in use.
"""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = ("project_key", "ticket_id")
NEWEST = ("version", "written_at")
SNAPSHOTS = "number long, name string, written_until timestamp"
# Rows may land in the log this long after the time that they carry.
LATENESS = timedelta(days=1)


def newest_rows(log: DataFrame, keys: tuple[str, ...] = KEY, newest: tuple[str, ...] = NEWEST) -> DataFrame:
    """For each key its row with the greatest ``newest``, all columns from that one row.

    Rows are reduced before they are shuffled, so a key with very many versions is
    no bottleneck.
    """
    picked = log.groupBy(*keys).agg(F.max_by(F.struct(*log.columns), F.struct(*newest)).alias("row"))
    return picked.select("row.*")


def _snapshots(spark: SparkSession, out_dir: str) -> DataFrame:
    spark.createDataFrame([], SNAPSHOTS).write.mode("append").parquet(f"{out_dir}/snapshots")
    return spark.read.schema(SNAPSHOTS).parquet(f"{out_dir}/snapshots")


def current_rows(log: DataFrame, out_dir: str) -> DataFrame:
    """One row for each key: those of the newest complete snapshot under ``out_dir`` and what ``log`` has gained since.

    Without a snapshot the whole log is read. Rows that both hold are harmless.
    """
    spark = log.sparkSession
    last = _snapshots(spark, out_dir).orderBy(F.desc("number")).first()
    if last is None:
        return newest_rows(log)
    snapshot = spark.read.schema(log.schema).parquet(f"{out_dir}/{last['name']}")
    gained = log if last["written_until"] is None else log.where(F.col("written_at") >= F.lit(last["written_until"] - LATENESS))
    return newest_rows(snapshot.unionByName(gained))


def compact(log: DataFrame, out_dir: str) -> DataFrame:
    """Writes ``current_rows`` as a new snapshot, lists it for readers and returns it.

    One run at a time may compact a log.
    """
    spark = log.sparkSession
    name = f"rows-{uuid.uuid4().hex}"
    current_rows(log, out_dir).write.parquet(f"{out_dir}/{name}")
    written = spark.read.schema(log.schema).parquet(f"{out_dir}/{name}")
    number = F.lit(_snapshots(spark, out_dir).count()).cast("long").alias("number")
    entry = written.agg(F.max("written_at").alias("written_until")).select(number, F.lit(name).alias("name"), "written_until")
    entry.write.mode("append").parquet(f"{out_dir}/snapshots")
    return written
