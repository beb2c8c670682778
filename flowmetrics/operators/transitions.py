"""Transition-log cleaning: timestamp normalisation, rejects and de-duplication.

A transition log holds one row per status change with at least ``ticket_id``,
``to_status`` and ``changed_at``. Change times land as text in mixed shapes;
``normalize_timestamps`` turns them into instants and ``timestamp_rejects``
returns exactly the rows it sets aside, so that the two together cover every
row with a ticket id once. Both are narrow projections and filters that stay
inside one whole-stage-codegen stage; no shuffle is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.timestamps import with_change_time

TRANSITION_COLUMNS = ("ticket_id", "project_key", "from_status", "to_status", "changed_at")

_PARSED = "__changed_at_parsed"


def _present(df: DataFrame, cols) -> list[str]:
    return [c for c in cols if c in df.columns]


def normalize_timestamps(
    df: DataFrame, column: str = "changed_at", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Rows with a ticket id and a parseable ``column``, that column as an instant.

    Returns the transition columns present in ``df`` (plus any in ``keep``),
    values unchanged except ``column``. Rows whose time is null or does not
    parse are left out; ``timestamp_rejects`` lists them. A column that is
    already a timestamp is kept as it is.
    """
    cols = _present(df, TRANSITION_COLUMNS) + [c for c in keep if c not in TRANSITION_COLUMNS]
    dtype = dict(df.dtypes)[column]
    with_ticket = df.where(F.col("ticket_id").isNotNull())
    if dtype == "timestamp":
        parsed = with_ticket.withColumn(_PARSED, F.col(column))
    elif dtype == "timestamp_ntz":
        parsed = with_ticket.withColumn(_PARSED, F.to_utc_timestamp(F.col(column), "UTC"))
    else:
        parsed = with_change_time(with_ticket, column, _PARSED)
    out = parsed.where(F.col(_PARSED).isNotNull()).withColumn(column, F.col(_PARSED))
    return out.select(*cols)


def timestamp_rejects(df: DataFrame, column: str = "changed_at") -> DataFrame:
    """Rows with a ticket id whose ``column`` is null or does not parse.

    Keeps the raw text, so the rows can be fixed at the source, with
    ``ticket_id``, ``project_key``, ``to_status`` and ``loaded_at`` when present.
    """
    cols = _present(df, ("ticket_id", "project_key", "to_status", column, "loaded_at"))
    parsed = with_change_time(df.where(F.col("ticket_id").isNotNull()), column, _PARSED)
    return parsed.where(F.col(_PARSED).isNull()).select(*cols)


def transition_dedup(df: DataFrame) -> DataFrame:
    """One row per distinct transition over the transition columns present.

    Nulls compare equal; case and white space are significant. Spark plans
    this as a hash aggregate with a map-side partial step, so repeated rows
    collapse before the shuffle.
    """
    return df.select(*_present(df, TRANSITION_COLUMNS)).dropDuplicates()
