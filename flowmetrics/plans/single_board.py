"""The metrics report of one board: a log without projects, and statuses given as four lists."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.timestamps import with_change_time
from flowmetrics.operators.lifecycle import cycle_time
from flowmetrics.operators.rolling import rolling_metrics
from flowmetrics.operators.weekly import weekly_metrics
from flowmetrics.sources.sinks import write_report

TICKET_COLUMNS = ("ticket_id", "timestamp_start", "timestamp_end", "cycletime", "median_cycletime", "p85_cycletime", "throughput")


@dataclass(frozen=True)
class Board:
    """The names of a board's statuses by lane. Case is ignored, white space is not."""

    todo: list[str] = field(default_factory=lambda: ["Todo"])
    wip: list[str] = field(default_factory=lambda: ["Doing"])
    done: list[str] = field(default_factory=lambda: ["Done"])
    ignore: list[str] = field(default_factory=list)

    def table(self, like: DataFrame) -> DataFrame:
        """The board as a board table of one project whose key is an empty text."""
        lanes = {"TODO": self.todo, "WIP": self.wip, "DONE": self.done, "IGNORE": self.ignore}
        rows = [(1, "", lane, name) for lane, names in lanes.items() for name in names]
        return like.sparkSession.createDataFrame(rows, "board_id long, project_key string, lane string, status_name string")


def undefined_rows(log: DataFrame, board: Board) -> DataFrame:
    """What keeps a log from being reported, each value once: ``reason`` and ``value``.

    ``undefined_status``: a status on none of the board's lists, in upper case, or
    null. ``unparseable_time``: the text of a change time that is missing or can't be
    read.
    """
    names = [F.upper(F.lit(name)) for names in (board.todo, board.wip, board.done, board.ignore) for name in names]
    timed = with_change_time(log.where("ticket_id is not null").select("ticket_id", "to_status", "changed_at"), "changed_at", "at")
    status = F.upper("to_status")
    defined = F.coalesce(status.isin(names), F.lit(False))
    faults = F.array(
        F.when(~defined, F.struct(F.lit("undefined_status").alias("reason"), status.alias("value"))),
        F.when(F.col("at").isNull(), F.struct(F.lit("unparseable_time").alias("reason"), F.col("changed_at").alias("value"))),
    )
    return timed.select(F.explode(F.array_compact(faults)).alias("fault")).select("fault.*").distinct()


def single_board_report(
    log: DataFrame, board: Board, out_dir: str, lookback_days: float = 7, open_tickets: str = "skip", on_fault: str = "raise"
) -> tuple[DataFrame, DataFrame]:
    """Metrics of one board whose tickets form one flow, whatever their ids.

    Args:
        log: status changes with ``ticket_id``, ``to_status`` and ``changed_at`` as
            text. Other columns and rows without a ticket id are ignored.
        open_tickets: ``skip`` leaves tickets that have not finished out of all
            metrics, ``fail`` raises ``ValueError`` naming some.
        on_fault: ``raise`` stops with ``ValueError`` at an undefined status or an
            unreadable time, naming all undefined statuses; ``reject`` returns empty
            reports instead.

    Faults are written to ``out_dir/rejected`` before any metric. Then
    ``out_dir/tickets`` has the finished tickets with the metrics of their trailing
    window, by ``timestamp_end``, and ``out_dir/weekly`` the metrics of every week, by
    ``startdate``. Both are returned.
    """
    if open_tickets not in ("skip", "fail") or on_fault not in ("raise", "reject"):
        raise ValueError(f"unknown mode: open_tickets={open_tickets!r}, on_fault={on_fault!r}")
    spark = log.sparkSession
    write_report(undefined_rows(log, board), f"{out_dir}/rejected", ["reason", "value"])
    rejected = spark.read.parquet(f"{out_dir}/rejected")
    accepted = rejected.isEmpty()
    if not accepted and on_fault == "raise":
        statuses = [r["value"] for r in rejected.where("reason = 'undefined_status'").orderBy("value").toLocalIterator()]
        times = [r["value"] for r in rejected.where("reason = 'unparseable_time'").limit(10).collect()]
        raise ValueError(f"Undefined statuses: {statuses}. Unreadable change times, at most 10: {times}")

    timed = with_change_time(log.select("ticket_id", "to_status", "changed_at"), "changed_at", "changed_at")
    transitions = timed.where(F.col("ticket_id").isNotNull() & F.lit(accepted)).withColumn("project_key", F.lit(""))
    write_report(cycle_time(transitions, board.table(log)).drop("project_key"), f"{out_dir}/lifecycles")
    cycle_times = spark.read.parquet(f"{out_dir}/lifecycles")
    if open_tickets == "fail":
        some = [r["ticket_id"] for r in cycle_times.where("timestamp_end is null").orderBy("timestamp_start").limit(10).collect()]
        if some:
            raise ValueError(f"Tickets that have not finished, at most 10: {some}")

    write_report(rolling_metrics(cycle_times, (), lookback_days).select(*TICKET_COLUMNS), f"{out_dir}/tickets", ["timestamp_end", "ticket_id"])
    write_report(weekly_metrics(cycle_times, ()), f"{out_dir}/weekly", ["startdate"])
    return spark.read.parquet(f"{out_dir}/tickets"), spark.read.parquet(f"{out_dir}/weekly")
