"""Readers for the three transition sources and their shaping operators.

* Wide transition logs (CSV exports or Parquet landings): columns are bound
  by name, whatever their position, and blank lines are skipped.
* Four-column exported changelogs with offset timestamps.
* Saved issue-search pages: one row per issue per fetched page, with the
  issue's nested changelog.

Readers only declare scans; all parsing is done by column expressions, so
Spark prunes unread columns at the file scan and pushes filters into it.
A missing input path is an error, as Spark reports it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmetrics.functions.timestamps import with_change_time

TRANSITION_TEXT_COLUMNS = ("ticket_id", "project_key", "from_status", "to_status", "changed_at")

ITEM = T.StructType(
    [
        T.StructField("field", T.StringType()),
        T.StructField("fieldtype", T.StringType()),
        T.StructField("fromString", T.StringType()),
        T.StructField("toString", T.StringType()),
    ]
)
HISTORY = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("created", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("items", T.ArrayType(ITEM)),
    ]
)
FIELDS = T.StructType(
    [
        T.StructField("summary", T.StringType()),
        T.StructField("issuetype", T.StringType()),
        T.StructField("project", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("labels", T.ArrayType(T.StringType())),
        T.StructField("created", T.StringType()),
    ]
)
# Schema of one saved issue-search row: the issue and the page it came on.
ISSUE_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_no", T.LongType()),
        T.StructField("start_at", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("issue_id", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("fields", FIELDS),
        T.StructField(
            "changelog",
            T.StructType([T.StructField("histories", T.ArrayType(HISTORY))]),
        ),
    ]
)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Scan ``path`` as ``fmt``; CSV is read with a header and every column as text.

    Quotes within quoted CSV texts are doubled, as spreadsheets write them. Texts
    with line breaks need the option ``multiLine=True``, which reads a file in one task.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("inferSchema", False).option("escape", '"')
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


def transition_scan(log: DataFrame) -> DataFrame:
    """The transition columns of a wide log, bound by name, blank lines skipped.

    Values are not interpreted: ``changed_at`` stays raw text, nothing is
    trimmed or re-cased and repeated rows stay. A blank line is a row whose
    ticket_id, to_status and changed_at are all null.
    """
    cols = [F.col(c).cast("string").alias(c) if c == "changed_at" else F.col(c)
            for c in TRANSITION_TEXT_COLUMNS if c in log.columns]
    blank = (
        F.col("ticket_id").isNull() & F.col("to_status").isNull() & F.col("changed_at").isNull()
    )
    return log.where(~blank).select(*cols)


def read_transitions(spark: SparkSession, path: str, fmt: str = "csv", **options) -> DataFrame:
    """Read a wide transition log from ``path`` and apply ``transition_scan``."""
    return transition_scan(read_table(spark, path, fmt, **options))


def changelog_export_load(rows: DataFrame) -> DataFrame:
    """Typed transitions from a four-column changelog export.

    ``changed_at`` becomes the instant its text denotes (offset applied,
    fraction kept); rows whose time does not parse are left out (see
    ``changelog_export_rejects``).
    """
    return (
        with_change_time(rows, "changed_at", "__ts")
        .where(F.col("__ts").isNotNull())
        .select("ticket_id", "from_status", "to_status", F.col("__ts").alias("changed_at"))
    )


def changelog_export_rejects(rows: DataFrame) -> DataFrame:
    """Export rows whose change time is null or does not parse, as raw text."""
    parsed = with_change_time(rows, "changed_at", "__ts")
    return parsed.where(F.col("__ts").isNull()).drop("__ts")


def read_issue_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan saved issue pages with the nested issue schema.

    JSON files hold one issue a line and are read with the declared schema, so no
    inference pass runs over the data; Parquet files carry their own schema. For
    answers of searches with many issues in one document see ``search_pages``.
    """
    if fmt == "json":
        return spark.read.schema(ISSUE_PAGE_SCHEMA).json(path)
    return read_table(spark, path, fmt)


def issue_scan(issues: DataFrame) -> DataFrame:
    """One row per fetched issue row with history and status-item counts."""
    histories = F.coalesce(F.col("changelog.histories"), F.array())
    status_items = F.aggregate(
        histories,
        F.lit(0).cast("bigint"),
        lambda acc, h: acc
        + F.size(F.filter(F.coalesce(h["items"], F.array()), lambda i: i["field"] == "status")),
    )
    return issues.select(
        "page_no",
        "issue_id",
        "key",
        F.col("fields.project").alias("project"),
        F.col("fields.issuetype").alias("issuetype"),
        F.size(histories).cast("bigint").alias("histories"),
        status_items.alias("status_items"),
    )


def flatten_changelog(issues: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One transition per ``status`` item of every history of every issue row.

    Two generators (histories, then items) unnest the changelog inside one
    task: no shuffle. ``changed_at`` is the history's created text as an
    instant; items whose history time does not parse are left out. ``keep``
    carries further columns of the issue row through.
    """
    per_history = issues.select(
        *keep,
        F.col("key").alias("ticket_id"),
        F.col("fields.project").alias("project_key"),
        F.explode("changelog.histories").alias("h"),
    )
    per_item = per_history.select(
        *keep,
        "ticket_id",
        "project_key",
        F.col("h.created").alias("__created"),
        F.explode("h.items").alias("i"),
    )
    return (
        per_item.where(F.col("i.field") == "status")
        .transform(lambda df: with_change_time(df, "__created", "changed_at"))
        .where(F.col("changed_at").isNotNull())
        .select(
            *keep,
            "ticket_id",
            "project_key",
            F.col("i.fromString").alias("from_status"),
            F.col("i.toString").alias("to_status"),
            "changed_at",
        )
    )


def issue_page_repeats(issues: DataFrame) -> DataFrame:
    """Issues fetched on more than one page: key of the lowest page, copies, pages."""
    return (
        issues.groupBy("issue_id")
        .agg(
            F.min_by("key", "page_no").alias("key"),
            F.count(F.lit(1)).alias("copies"),
            F.array_sort(F.collect_set("page_no")).alias("pages"),
        )
        .where(F.col("copies") >= 2)
    )
