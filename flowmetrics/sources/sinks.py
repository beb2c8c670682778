"""Report sinks: ordered, typed output files that read back unchanged.

Reports are written with a global sort (a range-partitioned shuffle, then a
sort within each partition), so part files are in key order and each holds a
bounded slice. Parquet keeps every value as it is. CSV output carries a header, a
microsecond timestamp format with an explicit offset and, where needed, quotes as
in spreadsheets: quotes within a text are doubled. ``read_report`` reads it back
with line breaks, backslashes, spaces and empty texts intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Timestamp text written to CSV: ISO 8601 with microseconds and UTC offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# A null is written as nothing and an empty text as two quotes. They are told apart
# as long as the reader takes another text than the empty one for null.
NO_TEXT = "\0"


def write_report(
    df: DataFrame,
    path: str,
    order_by: list[str] | tuple[str, ...] = (),
    fmt: str = "parquet",
    mode: str = "overwrite",
    sep: str = ",",
) -> None:
    """Write ``df`` to ``path`` sorted by ``order_by`` as Parquet or CSV."""
    out = df.orderBy(*order_by) if order_by else df
    writer = out.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = (
            writer.option("header", True)
            .option("sep", sep)
            .option("escape", '"')
            .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
        )
    writer.save(path)


def read_report(spark: SparkSession, path: str, like: DataFrame, fmt: str = "parquet", sep: str = ","):
    """Read a report written by ``write_report`` back with ``like``'s schema."""
    if fmt == "csv":
        back = (
            spark.read.option("header", True)
            .option("sep", sep)
            .option("escape", '"')
            .option("multiLine", True)
            .option("nullValue", NO_TEXT)
            .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
            .schema(like.schema)
            .csv(path)
        )
    else:
        back = spark.read.parquet(path)
    return back.select(*[F.col(c) for c in like.columns])
