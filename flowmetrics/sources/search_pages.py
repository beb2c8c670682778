"""Saved answers of issue searches: JSON documents with a page of issues each.

An issue tracker answers a search with one JSON document for every page of, say,
100 issues. Documents may be spread over many lines and hold any number of issues.
Each becomes one row here, whether it can be read or not, so that a broken
download is reported instead of missing its issues in silence. A document counts
as unreadable if it isn't JSON from its first to its last character or if a part
that is needed has another type than expected. None of its issues are used then,
so that it can be fetched and imported again without counting some twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.sources.readers import flatten_changelog
from flowmetrics.sources.sinks import write_report

ISSUE = """struct<key: string, fields: struct<project: string>, changelog: struct<histories: array<struct<
    created: string, items: array<struct<field: string, fromString: string, toString: string>>>>>>"""
DOCUMENT = f"struct<issues: array<{ISSUE}>, unreadable: string>"


def search_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row for each file under ``path``: ``path``, ``issues`` and whether the document is ``readable``.

    Files are read whole, as UTF-8. Spark passes over files without any bytes.
    """
    text = spark.read.text(path, wholetext=True)
    mode = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "unreadable"}
    # A parser stops at the end of the first value; in brackets, whatever follows it is an error.
    complete = F.from_json(F.concat(F.lit("["), "value", F.lit("]")), "array<struct<none: int>>", mode)
    parsed = text.select(
        F.col("_metadata.file_path").alias("path"),
        F.from_json("value", DOCUMENT, mode).alias("document"),
        complete.isNotNull().alias("complete"),
    )
    readable = F.col("complete") & F.col("document").isNotNull() & F.col("document.unreadable").isNull()
    return parsed.select("path", "document.issues", readable.alias("readable"))


def search_transitions(documents: DataFrame) -> DataFrame:
    """The status changes of all issues in the readable rows of ``search_documents``.

    One row for each changelog item whose field is exactly ``status``, as from
    ``flatten_changelog``. ``fields.project`` may be the project's key or, as
    trackers write it, an object with a ``key``.
    """
    issues = documents.where("readable").select(F.explode("issues").alias("issue"))
    project = F.coalesce(F.get_json_object("issue.fields.project", "$.key"), "issue.fields.project")
    return flatten_changelog(issues.select("issue.key", F.struct(project.alias("project")).alias("fields"), "issue.changelog"))


def import_search_pages(spark: SparkSession, path: str, out_dir: str, must_read_all: bool = False) -> DataFrame:
    """Writes the status changes in the saved answers under ``path`` to ``out_dir/transitions`` and returns them.

    The paths of unreadable documents are written to ``out_dir/unreadable`` first.
    With ``must_read_all``, any such document then raises ``ValueError`` before
    transitions are written. These are ordered by ``changed_at``.
    """
    documents = search_documents(spark, path)
    write_report(documents.where("not readable").select("path"), f"{out_dir}/unreadable", ["path"])
    if must_read_all:
        some = [r["path"] for r in spark.read.parquet(f"{out_dir}/unreadable").limit(10).collect()]
        if some:
            raise ValueError("Unreadable search answers, listed in full under the output folder: " + ", ".join(some))
    write_report(search_transitions(documents), f"{out_dir}/transitions", ["changed_at", "ticket_id"])
    return spark.read.parquet(f"{out_dir}/transitions")
