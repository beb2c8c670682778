"""Reading the corpus tables and writing intermediate tables to shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowmetrics.jobs import configure, output_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``data_dir``."""
    configure(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the cluster's shared folder and read back.

    Later steps read the files, so they neither recompute ``df`` nor depend on
    the executors that made it.
    """
    spark = df.sparkSession
    path = output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
