"""End-to-end flow jobs: validate, compute and write the two metric reports.

Each job gates projects before any metric is computed: a project whose log
enters a status its board neither defines nor ignores, or that has no board,
is rejected and gets no metric rows. The status-log job also rejects projects
with a missing or unparseable change time. Rejections are a table of their own
(``project_key, reason, value``), one row per offending status or time text,
so that a project with millions of bad rows never becomes one large list.

The log is read and parsed once. All that the gate and the metrics need of it is
when each ticket first and last entered each status, and which times can't be
read. That is counted before it is shuffled and written; everything after works on
the written table, which has a few rows for each ticket however often a bot moved it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.timestamps import with_change_time
from flowmetrics.operators.joins import bounded_broadcast
from flowmetrics.operators.lifecycle import cycle_time
from flowmetrics.operators.rolling import rolling_metrics
from flowmetrics.operators.validation import undefined_statuses
from flowmetrics.operators.weekly import weekly_metrics
from flowmetrics.sources.readers import changelog_export_load, flatten_changelog
from flowmetrics.sources.sinks import write_report

TICKET_REPORT_COLUMNS = (
    "project_key",
    "ticket_id",
    "timestamp_start",
    "timestamp_end",
    "cycletime",
    "median_cycletime",
    "p85_cycletime",
    "throughput",
)
WEEKLY_REPORT_COLUMNS = (
    "project_key",
    "startdate",
    "enddate",
    "cycletime_p50",
    "cycletime_p85",
    "throughput",
)
PARTS = ("tickets", "weekly")


class FlowReport(NamedTuple):
    """The three tables of a flow job; reports that weren't asked for are None."""

    tickets: DataFrame | None
    weekly: DataFrame | None
    rejected: DataFrame


def status_entries(log: DataFrame) -> DataFrame:
    """When each ticket first and last entered each status.

    ``log`` has ``project_key, ticket_id, to_status`` and ``changed_at``, as text or
    as an instant; rows without a ticket id are dropped. Returns one row for each
    ticket, upper-cased ``to_status`` and ``time_text``: the text of a change time
    that can't be read, else null. ``unread`` marks such rows, as a missing time has
    no text. ``first`` and ``last`` are instants.
    """
    rows = log.where(F.col("ticket_id").isNotNull()).select("project_key", "ticket_id", "to_status", "changed_at")
    if dict(rows.dtypes)["changed_at"] == "string":
        rows = with_change_time(rows, "changed_at", "at")
    else:
        rows = rows.withColumn("at", F.col("changed_at"))
    text = F.when(F.col("at").isNull(), F.col("changed_at").cast("string"))
    return rows.groupBy(
        "project_key", "ticket_id", F.upper("to_status").alias("to_status"), text.alias("time_text"), F.col("at").isNull().alias("unread")
    ).agg(F.min("at").alias("first"), F.max("at").alias("last"))


def status_rejections(log: DataFrame, boards: DataFrame) -> DataFrame:
    """``project_key, reason, value`` for undefined statuses and board-less projects."""
    undefined = undefined_statuses(log, boards).select(
        "project_key", F.lit("undefined_status").alias("reason"), F.col("status").alias("value")
    )
    projects = log.where(F.col("ticket_id").isNotNull()).select("project_key").distinct()
    with_board = bounded_broadcast(boards.select("project_key").distinct())
    no_board = projects.join(with_board, ["project_key"], "left_anti").select(
        "project_key", F.lit("no_board").alias("reason"), F.lit(None).cast("string").alias("value")
    )
    return undefined.unionByName(no_board)


def time_rejections(entries: DataFrame) -> DataFrame:
    """``project_key, reason, value`` for each distinct missing or unparseable time text."""
    reason = F.lit("unparseable_time").alias("reason")
    return entries.where("unread").select("project_key", reason, F.col("time_text").alias("value")).distinct()


def gated_lifecycles(log: DataFrame, boards: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The gate, and the cycle times of the projects that pass it, both as written under ``out_dir``.

    1. ``entries``: ``status_entries`` of the log.
    2. ``rejected``: one row for each reason to reject a project, before any metric.
    3. ``lifecycles``: start, end and cycle time of every ticket of accepted projects.
    """
    spark = log.sparkSession
    write_report(status_entries(log), f"{out_dir}/entries")
    entries = spark.read.parquet(f"{out_dir}/entries")

    rejections = status_rejections(entries, boards).unionByName(time_rejections(entries))
    write_report(rejections, f"{out_dir}/rejected", ["project_key", "reason", "value"])
    rejected = spark.read.parquet(f"{out_dir}/rejected")

    projects = entries.select("project_key").distinct().where(F.col("project_key").isNotNull())
    accepted = projects.join(rejected.select("project_key"), ["project_key"], "left_anti")
    kept = entries.join(bounded_broadcast(accepted), ["project_key"], "left_semi")
    times = F.explode(F.array_distinct(F.array("first", "last"))).alias("changed_at")
    write_report(cycle_time(kept.select("project_key", "ticket_id", "to_status", times), boards), f"{out_dir}/lifecycles")
    return rejected, spark.read.parquet(f"{out_dir}/lifecycles")


def flow_metrics_report(
    log: DataFrame,
    boards: DataFrame,
    out_dir: str,
    lookback_days: float = 7,
    week_tz: str = "UTC",
    parts: tuple[str, ...] = PARTS,
) -> FlowReport:
    """The metrics job over a log of status changes and a board table.

    Rows without a ticket id are dropped. A project is rejected for an undefined
    status, a missing or unparseable change time, or a missing board.

    The job runs in stages written under ``out_dir``: those of ``gated_lifecycles``,
    then ``tickets`` ordered by finish time and ``weekly`` by project and week, or the
    one of them that ``parts`` names. Written stages also cut the lineage, so a lost
    executor's work is redone from them and not from the log.
    """
    spark = log.sparkSession
    rejected, cycle_times = gated_lifecycles(log, boards, out_dir)
    tickets = weekly = None
    if "tickets" in parts:
        metrics = rolling_metrics(cycle_times, ("project_key",), lookback_days).select(*TICKET_REPORT_COLUMNS)
        write_report(metrics, f"{out_dir}/tickets", ["timestamp_end", "ticket_id", "project_key"])
        tickets = spark.read.parquet(f"{out_dir}/tickets")
    if "weekly" in parts:
        metrics = weekly_metrics(cycle_times, ("project_key",), tz=week_tz).select(*WEEKLY_REPORT_COLUMNS)
        write_report(metrics, f"{out_dir}/weekly", ["project_key", "startdate"])
        weekly = spark.read.parquet(f"{out_dir}/weekly")
    return FlowReport(tickets, weekly, rejected)


def issue_flow_report(issues: DataFrame, boards: DataFrame, out_dir: str, **options) -> FlowReport:
    """``flow_metrics_report`` over the status changes in saved issue pages.

    Changes whose time does not parse are left out and reject nothing.
    """
    return flow_metrics_report(flatten_changelog(issues), boards, out_dir, **options)


def project_of_ticket(ticket_id: str = "ticket_id"):
    """Project key of a ``PROJECT-NUMBER`` ticket id: the text before the first '-'."""
    return F.substring_index(F.col(ticket_id), "-", 1)


def changelog_flow_report(rows: DataFrame, boards: DataFrame, out_dir: str, **options) -> FlowReport:
    """``flow_metrics_report`` over a four-column changelog export.

    The project is the ticket-id prefix. Rows whose time does not parse are left out
    and reject nothing.
    """
    transitions = changelog_export_load(rows).withColumn("project_key", project_of_ticket())
    return flow_metrics_report(transitions, boards, out_dir, **options)
