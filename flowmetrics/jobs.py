"""Ready-to-run jobs over a folder of tables, one per report or check.

Every job takes ``(spark, data_dir)``: ``data_dir`` holds the landed tables
``status_log``, ``changelog_rows``, ``issue_pages``, ``boards`` and
``saved_filters`` as Parquet (``<data_dir>/<table>.parquet``). Jobs return a
DataFrame; jobs whose purpose is to write a table write it under the shared
output folder (see ``output_dir``) and return the table as read back.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.operators import board as board_ops
from flowmetrics.operators import forecast, history, progress, revisions, validation, waiting
from flowmetrics.operators import lifecycle as life
from flowmetrics.operators import weekly as wk
from flowmetrics.operators.rolling import rolling_metrics, rolling_throughput
from flowmetrics.operators.scope import issue_scope, issues_by_filter, scope_issues
from flowmetrics.operators.transitions import (
    normalize_timestamps,
    timestamp_rejects,
    transition_dedup,
)
from flowmetrics.plans import lead_time, reports, single_board
from flowmetrics.sources import readers
from flowmetrics.sources.sinks import read_report, write_report
from flowmetrics.streaming import compaction

DEFAULT_FILTER = "Delivery overview"
# The one board that the exported changelog's tickets move on.
EXPORT_BOARD = single_board.Board(
    todo=["Backlog", "To Do"], wip=["In Progress", "Review", "QA"], done=["Done"], ignore=["Blocked", "Not Needed"]
)


# --------------------------------------------------------------------------
# Session and paths


def configure(spark: SparkSession) -> None:
    """Session settings the jobs rely on: UTC session clock, AQE with skew joins."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The landed table ``name`` under ``data_dir``."""
    configure(spark)
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    Taken from ``spark.checkpoint.dir``. Only a local session without one gets
    a fresh temporary folder, which is then also set as its checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="flowmetrics-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def output_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run's output of job ``name``."""
    return f"{shared_dir(spark).rstrip('/')}/flowmetrics-out/{name}-{uuid.uuid4().hex}"


def _log(spark, data_dir):
    return table(spark, data_dir, "status_log")


def _boards(spark, data_dir):
    return table(spark, data_dir, "boards")


def _transitions(spark, data_dir):
    return normalize_timestamps(_log(spark, data_dir))


def _cycle_times(spark, data_dir):
    return life.cycle_time(_transitions(spark, data_dir), _boards(spark, data_dir))


# --------------------------------------------------------------------------
# Scans and cleaning


def transition_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transition columns of the wide log, by name, blank lines skipped, raw values."""
    return readers.transition_scan(_log(spark, data_dir))


def normalize_timestamps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status-log rows with their change time as an instant; bad times set aside."""
    return _transitions(spark, data_dir)


def timestamp_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status-log rows whose change time is missing or does not parse."""
    return timestamp_rejects(_log(spark, data_dir))


def transition_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed transitions with repeats removed, written and read back."""
    deduped = transition_dedup(_transitions(spark, data_dir))
    path = output_dir(spark, "transitions-dedup")
    write_report(deduped, path)
    return read_report(spark, path, deduped)


def transition_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed transitions written as Parquet by change time, read back by the scan."""
    parsed = _transitions(spark, data_dir).select(*readers.TRANSITION_TEXT_COLUMNS)
    path = output_dir(spark, "transition-export")
    write_report(parsed, path, ["changed_at", "ticket_id"])
    back = readers.read_transitions(spark, path, "parquet")
    return normalize_timestamps(back)


def changelog_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transitions of the changelog export, written by change time, read back.

    Rows whose time does not parse are written to ``rejected`` beside them.
    """
    rows = table(spark, data_dir, "changelog_rows")
    path = output_dir(spark, "changelog-transitions")
    write_report(readers.changelog_export_rejects(rows), f"{path}/rejected")
    typed = readers.changelog_export_load(rows)
    write_report(typed, f"{path}/transitions", ["changed_at", "ticket_id"])
    return read_report(spark, f"{path}/transitions", typed)


def issue_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched issue rows with history and status-item counts."""
    return readers.issue_scan(table(spark, data_dir, "issue_pages"))


def issue_scope_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue rows selected by the default favourite filter."""
    return issue_scope(
        table(spark, data_dir, "issue_pages"), table(spark, data_dir, "saved_filters"),
        DEFAULT_FILTER,
    )


def flatten_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One transition per status item of every fetched issue."""
    return readers.flatten_changelog(table(spark, data_dir, "issue_pages"))


def issue_page_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues fetched on more than one page."""
    return readers.issue_page_repeats(table(spark, data_dir, "issue_pages"))


def changelog_extract(spark: SparkSession, data_dir: str, name: str = DEFAULT_FILTER):
    """Status transitions of the issues a saved filter selects, written by change time."""
    issues = scope_issues(
        table(spark, data_dir, "issue_pages"), table(spark, data_dir, "saved_filters"), name
    )
    flat = readers.flatten_changelog(issues).select(
        "ticket_id", "from_status", "to_status", "changed_at"
    )
    path = output_dir(spark, "changelog-extract")
    write_report(flat, path, ["changed_at", "ticket_id"])
    back = readers.read_transitions(spark, path, "parquet")
    return normalize_timestamps(back).select("ticket_id", "from_status", "to_status", "changed_at")


def transition_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three transition sources in one schema, with the source of each row.

    Status-log and export rows whose time is missing or does not parse are
    written, raw and tagged with their source, to ``rejected`` beside the
    unified table.
    """
    log_rows = _log(spark, data_dir)
    export_rows = table(spark, data_dir, "changelog_rows")
    path = output_dir(spark, "transitions")
    rejects = (
        timestamp_rejects(log_rows)
        .withColumn("source", F.lit("status_log"))
        .unionByName(
            readers.changelog_export_rejects(export_rows).withColumn(
                "source", F.lit("changelog_rows")
            ),
            allowMissingColumns=True,
        )
    )
    write_report(rejects, f"{path}/rejected")
    unified = _unified(spark, data_dir)
    write_report(unified, f"{path}/transitions")
    return read_report(spark, f"{path}/transitions", unified)


def _unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed transitions of all three sources with their ``source``."""
    cols = ["ticket_id", "from_status", "to_status", "changed_at"]
    log = normalize_timestamps(_log(spark, data_dir)).select(*cols, F.lit("status_log").alias("source"))
    export = readers.changelog_export_load(table(spark, data_dir, "changelog_rows")).select(
        *cols, F.lit("changelog_rows").alias("source")
    )
    pages = readers.flatten_changelog(table(spark, data_dir, "issue_pages")).select(
        *cols, F.lit("issue_pages").alias("source")
    )
    return log.unionByName(export).unionByName(pages)


def history_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of all sources that don't start in the status where their ticket was last left."""
    return history.history_breaks(_unified(spark, data_dir))


def time_in_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project and status, how often issues stayed in it and for how many hours."""
    return waiting.time_in_status(table(spark, data_dir, "issue_pages"))


def lifecycle_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest row of each ticket in the lifecycle version log, written as a snapshot for readers."""
    return compaction.compact(table(spark, data_dir, "lifecycle_versions"), output_dir(spark, "lifecycle-snapshots"))


# --------------------------------------------------------------------------
# Boards and validation


def board_status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per board and upper-cased status with a flag per lane."""
    return board_ops.board_status_flags(_boards(spark, data_dir))


def known_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses each board defines in its TODO, WIP and DONE lanes."""
    return board_ops.known_statuses(_boards(spark, data_dir))


def board_lane_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Board statuses listed in more than one lane."""
    return board_ops.board_lane_conflicts(_boards(spark, data_dir))


def classify_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed transitions flagged WIP and/or DONE by their project's board."""
    return board_ops.classify_transitions(_transitions(spark, data_dir), _boards(spark, data_dir))


def wip_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed transitions into a WIP status of their project's board."""
    return board_ops.wip_transitions(_transitions(spark, data_dir), _boards(spark, data_dir))


def done_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed transitions into a DONE status of their project's board."""
    return board_ops.done_transitions(_transitions(spark, data_dir), _boards(spark, data_dir))


def distinct_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct upper-cased statuses entered per project."""
    return validation.distinct_statuses(_log(spark, data_dir))


def undefined_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project, statuses its board neither defines nor ignores."""
    return validation.undefined_statuses(_log(spark, data_dir), _boards(spark, data_dir))


def status_gate(spark: SparkSession, data_dir: str, stop_on_failure: bool = False):
    """Pass or fail per project; optionally raise naming every undefined status."""
    log, boards = _log(spark, data_dir), _boards(spark, data_dir)
    if stop_on_failure:
        validation.assert_statuses_defined(log, boards)
    return validation.status_gate(log, boards)


def board_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projects with log rows but no board, and boards without log rows."""
    return validation.board_coverage(_log(spark, data_dir), _boards(spark, data_dir))


def status_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitions and tickets per project and status."""
    return validation.status_frequency(_log(spark, data_dir))


# --------------------------------------------------------------------------
# Lifecycles


def ticket_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """First WIP entry per ticket."""
    return life.ticket_start(_transitions(spark, data_dir), _boards(spark, data_dir))


def ticket_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last DONE entry per ticket."""
    return life.ticket_end(_transitions(spark, data_dir), _boards(spark, data_dir))


def ticket_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and end of every ticket that entered WIP."""
    return life.ticket_lifecycle(_transitions(spark, data_dir), _boards(spark, data_dir))


def cycle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifecycle plus cycle time in elapsed days, rounded up."""
    return _cycle_times(spark, data_dir)


def open_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Started tickets not yet done."""
    return life.open_tickets(_transitions(spark, data_dir), _boards(spark, data_dir))


def done_without_wip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets done without ever entering WIP."""
    return life.done_without_wip(_transitions(spark, data_dir), _boards(spark, data_dir))


def negative_cycle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished tickets whose last DONE precedes their first WIP."""
    return life.negative_cycle_times(_transitions(spark, data_dir), _boards(spark, data_dir))


def reopened_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets that re-entered WIP after their first DONE."""
    return life.reopened_tickets(_transitions(spark, data_dir), _boards(spark, data_dir))


def ticket_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting week of each finished ticket."""
    return life.ticket_week(_transitions(spark, data_dir), _boards(spark, data_dir))


def lifecycle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project counts of started, finished, open, done-without-WIP and negative tickets."""
    return life.lifecycle_summary(_transitions(spark, data_dir), _boards(spark, data_dir))


# --------------------------------------------------------------------------
# Per-ticket trailing metrics


def rolling_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 7-day p50, p85 and throughput per finished ticket, per project."""
    return rolling_metrics(_cycle_times(spark, data_dir), ("project_key",), 7)


def rolling_metrics_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 7-day metrics over all projects as one flow."""
    return rolling_metrics(_cycle_times(spark, data_dir), (), 7)


def rolling_throughput_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets of the same project finished in each ticket's trailing 7 days."""
    return rolling_throughput(_cycle_times(spark, data_dir), ("project_key",), 7)


def rolling_metrics_lookback_14(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing metrics with a 14-day lookback."""
    return rolling_metrics(_cycle_times(spark, data_dir), ("project_key",), 14)


def rolling_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 7-day metrics with approximate percentiles."""
    return rolling_metrics(_cycle_times(spark, data_dir), ("project_key",), 7, approx=True)


# --------------------------------------------------------------------------
# Whole-history and chart tables


def cycle_time_percentiles_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished tickets and whole-history p50/p85 cycle time per project."""
    return wk.cycle_time_percentiles(_cycle_times(spark, data_dir))


def cycle_time_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate whole-history p50/p85 cycle time per project."""
    return wk.cycle_time_percentiles(_cycle_times(spark, data_dir), approx=True)


def cycle_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished tickets per project and cycle-time value."""
    return wk.cycle_time_histogram(_cycle_times(spark, data_dir))


def cycle_time_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finish date against cycle time per finished ticket."""
    return wk.cycle_time_scatter(_cycle_times(spark, data_dir))


def throughput_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks per project and weekly throughput value."""
    return wk.throughput_histogram(wk.weekly_metrics(_cycle_times(spark, data_dir)))


def cumulative_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project and day, how many tickets had started, had finished and were in progress."""
    return progress.cumulative_flow(life.ticket_lifecycle(_transitions(spark, data_dir), _boards(spark, data_dir)))


def aging_work(spark: SparkSession, data_dir: str, at: datetime | None = None) -> DataFrame:
    """Open tickets with their age at ``at``, by default the time of the latest change, and whether they are overdue."""
    if at is None:
        latest = _transitions(spark, data_dir).agg(F.unix_micros(F.max("changed_at"))).first()[0]
        instant = F.timestamp_micros(F.lit(latest).cast("long"))
    else:
        instant = F.lit(at)
    return progress.aging_work(_cycle_times(spark, data_dir), instant)


def delivery_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project, how many weeks its open tickets will take at the pace of its past weeks."""
    cycle_times = _cycle_times(spark, data_dir)
    return forecast.delivery_forecast(cycle_times.where("timestamp_end is null"), wk.weekly_metrics(cycle_times))


# --------------------------------------------------------------------------
# Weekly series


def weekly_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled weekly p50, p85 and throughput per project."""
    return wk.weekly_metrics(_cycle_times(spark, data_dir))


def weekly_metrics_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled weekly metrics over all projects as one series."""
    return wk.weekly_metrics(_cycle_times(spark, data_dir), by=())


def weekly_metrics_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rollup of weeks with at least one finished ticket."""
    weeks = wk.ticket_weeks(_cycle_times(spark, data_dir))
    return wk.weekly_observed(weeks)


def week_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reporting week per project between its first and last finish week."""
    return wk.week_spine(_cycle_times(spark, data_dir))


def series_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last finish week, weeks and empty weeks per project."""
    return wk.series_bounds(_cycle_times(spark, data_dir))


def weekly_metrics_by_issue_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled weekly metrics per project and issue type.

    A ticket's issue type is the greatest non-null type on its parsed rows.
    """
    parsed = normalize_timestamps(_log(spark, data_dir), keep=("issue_type",))
    types = parsed.groupBy("project_key", "ticket_id").agg(F.max("issue_type").alias("issue_type"))
    ct = life.cycle_time(parsed.drop("issue_type"), _boards(spark, data_dir))
    typed = ct.join(types, ["project_key", "ticket_id"], "left")
    return wk.weekly_metrics(typed, by=("project_key", "issue_type"))


def weekly_metrics_monday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly metrics with Monday-to-Sunday weeks."""
    return wk.weekly_metrics(_cycle_times(spark, data_dir), week_starts_on="monday")


def weekly_metrics_offset_tz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly metrics with weeks taken on a +02:00 wall clock."""
    return wk.weekly_metrics(_cycle_times(spark, data_dir), tz="+02:00")


def weekly_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly throughput per project, empty weeks null."""
    return wk.weekly_metrics(_cycle_times(spark, data_dir)).select(
        "project_key", "startdate", "enddate", "throughput"
    )


def weekly_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly metrics with approximate percentiles."""
    return wk.weekly_metrics(_cycle_times(spark, data_dir), approx=True)


def weekly_report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each week's metrics have moved since the week closed."""
    parsed = normalize_timestamps(_log(spark, data_dir), keep=("loaded_at",))
    return revisions.weekly_report_revisions(parsed, _boards(spark, data_dir))


def board_weekly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly metrics per board: issues from the board's saved filter, lanes from the board."""
    boards = _boards(spark, data_dir)
    issues = table(spark, data_dir, "issue_pages")
    filters = table(spark, data_dir, "saved_filters")
    per_filter = issues_by_filter(issues, filters)
    board_filter = boards.select("board_id", "filter_id").distinct()
    per_board = per_filter.join(F.broadcast(board_filter), "filter_id")
    flat = readers.flatten_changelog(per_board, keep=("board_id",))
    ct = life.cycle_time(flat, boards, key="board_id")
    return wk.weekly_metrics(ct, by=("board_id",))


# --------------------------------------------------------------------------
# End-to-end reports


def flow_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each project, write rejections, per-ticket and weekly reports."""
    report = reports.flow_metrics_report(
        _log(spark, data_dir), _boards(spark, data_dir), out_dir=output_dir(spark, "flow-report")
    )
    return report.tickets


def issue_flow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flow job from saved issue pages."""
    report = reports.issue_flow_report(
        table(spark, data_dir, "issue_pages"),
        _boards(spark, data_dir),
        out_dir=output_dir(spark, "issue-flow-report"),
    )
    return report.tickets


def changelog_flow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly metrics from the changelog export on a +02:00 wall clock."""
    report = reports.changelog_flow_report(
        table(spark, data_dir, "changelog_rows"),
        _boards(spark, data_dir),
        out_dir=output_dir(spark, "changelog-flow-report"),
        week_tz="+02:00",
    )
    return report.weekly


def issue_weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly metrics from saved issue pages, for projects whose statuses are all on their board."""
    report = reports.issue_flow_report(
        table(spark, data_dir, "issue_pages"),
        _boards(spark, data_dir),
        out_dir=output_dir(spark, "issue-weekly-report"),
        parts=("weekly",),
    )
    return report.weekly


def changelog_ticket_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing metrics from the changelog export, for projects whose statuses are all on their board.

    Rows whose time does not parse are written beside the report.
    """
    rows = table(spark, data_dir, "changelog_rows")
    path = output_dir(spark, "changelog-ticket-report")
    write_report(readers.changelog_export_rejects(rows), f"{path}/unparseable")
    return reports.changelog_flow_report(rows, _boards(spark, data_dir), out_dir=path, parts=("tickets",)).tickets


def lead_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly lead and waiting times of issues from their creation on."""
    issues = table(spark, data_dir, "issue_pages")
    return lead_time.lead_time_report(issues, _boards(spark, data_dir), output_dir(spark, "lead-time-report"))


def single_board_report(spark: SparkSession, data_dir: str, board: single_board.Board = EXPORT_BOARD) -> DataFrame:
    """Trailing metrics of the changelog export as one flow on one board; nothing if a status or time is faulty."""
    log = table(spark, data_dir, "changelog_rows")
    tickets, _ = single_board.single_board_report(log, board, output_dir(spark, "single-board-report"), on_fault="reject")
    return tickets


def ticket_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ticket trailing metrics of every project, written by finish time."""
    tickets = rolling_metrics(_cycle_times(spark, data_dir)).select(
        *reports.TICKET_REPORT_COLUMNS
    )
    path = output_dir(spark, "ticket-report")
    write_report(tickets, path, ["timestamp_end", "ticket_id", "project_key"])
    return read_report(spark, path, tickets)


def weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled weekly metrics of every project, written by project and week."""
    weekly = wk.weekly_metrics(_cycle_times(spark, data_dir)).select(
        *reports.WEEKLY_REPORT_COLUMNS
    )
    path = output_dir(spark, "weekly-report")
    write_report(weekly, path, ["project_key", "startdate"])
    return read_report(spark, path, weekly)
