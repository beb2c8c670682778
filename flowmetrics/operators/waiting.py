"""How long issues stay in each status, to find the step where work waits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.functions.stats import exact_percentiles, round_up
from flowmetrics.functions.timestamps import with_change_time

MICROS_PER_HOUR = 3_600_000_000


def latest_copies(issues: DataFrame) -> DataFrame:
    """Each ``issue_id`` once, by its copy fetched last: ``issue_id, project_key, histories``.

    An issue can be on several saved pages, as pages shift while they are fetched.
    Among copies fetched at the same time the one on the highest page counts.
    """
    copy = F.struct(F.col("fields.project").alias("project_key"), F.col("changelog.histories").alias("histories"))
    latest = issues.groupBy("issue_id").agg(F.max_by(copy, F.struct("fetched_at", "page_no")).alias("copy"))
    return latest.select("issue_id", "copy.*")


def status_stays(issues: DataFrame) -> DataFrame:
    """One row for each stay of an issue in a status: ``project_key, issue_id, status, entered_at, left_at``.

    A stay runs from one status change to the issue's next, even one into the same
    status. The last change begins no stay. Changes at the same instant keep their
    order in the changelog, and those whose time does not parse are left out. The
    status is in upper case.
    """
    histories = latest_copies(issues).select("issue_id", "project_key", F.posexplode("histories").alias("history_no", "history"))
    items = histories.select("issue_id", "project_key", "history_no", "history.created", F.posexplode("history.items").alias("item_no", "item"))
    changes = with_change_time(items.where("item.field = 'status'"), "created", "entered_at").where("entered_at is not null")
    following = F.lead("entered_at").over(Window.partitionBy("issue_id").orderBy("entered_at", "history_no", "item_no"))
    stays = changes.select("project_key", "issue_id", F.upper("item.toString").alias("status"), "entered_at", following.alias("left_at"))
    return stays.where("left_at is not null")


def time_in_status(issues: DataFrame) -> DataFrame:
    """Per project and status: how many stays, and their median and 85th percentile in hours.

    Each stay is rounded up to whole hours first, so few different lengths are counted.
    """
    length = F.unix_micros("left_at") - F.unix_micros("entered_at")
    hours = status_stays(issues).withColumn("hours", F.ceil(length / MICROS_PER_HOUR))
    return (
        hours.groupBy("project_key", "status")
        .agg(F.count("*").alias("stays"), exact_percentiles("hours").alias("percentiles"))
        .select("project_key", "status", "stays", *[round_up(F.col("percentiles")[i]).alias(c) for i, c in enumerate(("hours_p50", "hours_p85"))])
    )
