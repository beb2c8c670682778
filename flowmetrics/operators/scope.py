"""Issue scope: which fetched issues a saved filter selects.

A saved filter names the projects it selects and, optionally, the issue types.
Users pick a filter by its exact name among their favourites; names are not
unique, so the lowest filter id wins. Filtering by one named filter turns the
filter's lists into literal predicates on the scan. Scoping every issue by
every filter at once (one board per filter) is an equi-join on the project
against the filters exploded to one row per project, broadcast after a size
check, with the issue-type test applied after the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from flowmetrics.operators.joins import bounded_broadcast


def saved_filter(filters: DataFrame, name: str) -> Row:
    """The favourite filter named exactly ``name`` with the lowest id.

    Raises ``ValueError`` naming ``name`` when there is none.
    """
    rows = (
        filters.where(F.col("favourite") & (F.col("filter_name") == F.lit(name)))
        .orderBy("filter_id")
        .limit(1)
        .collect()
    )
    if not rows:
        raise ValueError(f"No favourite saved filter named {name!r}")
    return rows[0]


def filter_predicate(row: Row, project="fields.project", issuetype="fields.issuetype"):
    """Column predicate for one saved filter: project in its list, type when set."""
    cond = F.col(project).isin(list(row["project_keys"] or []))
    if row["issue_types"] is not None:
        cond = cond & F.col(issuetype).isin(list(row["issue_types"]))
    return F.coalesce(cond, F.lit(False))


def scope_issues(issues: DataFrame, filters: DataFrame, name: str) -> DataFrame:
    """Issue rows selected by the favourite filter named exactly ``name``."""
    return issues.where(filter_predicate(saved_filter(filters, name)))


def issue_scope(issues: DataFrame, filters: DataFrame, name: str = "Delivery overview"):
    """Scoped issue rows as ``page_no, issue_id, key, project, issuetype``."""
    return scope_issues(issues, filters, name).select(
        "page_no",
        "issue_id",
        "key",
        F.col("fields.project").alias("project"),
        F.col("fields.issuetype").alias("issuetype"),
    )


def issues_by_filter(issues: DataFrame, filters: DataFrame) -> DataFrame:
    """Every (filter_id, issue row) pair where the filter selects the issue.

    Filters are exploded to one row per selected project and joined on it, so
    each issue meets only the filters of its own project.
    """
    per_project = bounded_broadcast(
        filters.select(
            "filter_id",
            F.explode("project_keys").alias("__project"),
            F.col("issue_types").alias("__types"),
        ).distinct()
    )
    joined = issues.join(per_project, F.col("fields.project") == F.col("__project"))
    type_ok = F.col("__types").isNull() | F.coalesce(
        F.array_contains(F.col("__types"), F.col("fields.issuetype")), F.lit(False)
    )
    return joined.where(type_ok).drop("__project", "__types")
