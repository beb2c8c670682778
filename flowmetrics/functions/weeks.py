"""Calendar helpers for reporting weeks, as Spark column expressions.

Flow reports group finished tickets by week. By default a week gathers
Sunday to Saturday and is labelled by the Monday inside it, so a ticket that
finishes on a Sunday is reported under the following day's Monday. Weeks can
also run Monday to Sunday. The calendar date of an instant is taken on a
fixed UTC offset (default UTC), computed from epoch microseconds so that the
result never depends on the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

WEEK_STARTS = ("sunday", "monday")

_OFFSET = re.compile(r"^(?:UTC|Z|([+-])(\d{2}):?(\d{2}))$")


def offset_micros(tz: str) -> int:
    """Microseconds east of UTC for ``"UTC"``, ``"Z"``, ``"+HH:MM"`` or ``"+HHMM"``."""
    m = _OFFSET.match(tz.strip())
    if not m:
        raise ValueError(f"time zone must be UTC or a fixed offset like +02:00, got {tz!r}")
    if m.group(1) is None:
        return 0
    sign = -1 if m.group(1) == "-" else 1
    return sign * (int(m.group(2)) * 3600 + int(m.group(3)) * 60) * 1_000_000


def local_date(ts: Column | str, tz: str = "UTC") -> Column:
    """Calendar date of instant ``ts`` on the wall clock of fixed offset ``tz``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c) + F.lit(offset_micros(tz))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def week_start(day: Column, week_starts_on: str = "sunday") -> Column:
    """Monday that labels the reporting week of date ``day``.

    ``"sunday"``: weeks run Sunday to Saturday; a Sunday maps to the next day.
    ``"monday"``: weeks run Monday to Sunday; a Sunday maps back six days.
    ``dayofweek`` numbers Sunday 1 to Saturday 7.
    """
    if week_starts_on == "sunday":
        return F.date_add(day, F.lit(2) - F.dayofweek(day))
    if week_starts_on == "monday":
        return F.date_sub(day, F.pmod(F.dayofweek(day) + F.lit(5), F.lit(7)))
    raise ValueError(f"week_starts_on must be one of {WEEK_STARTS}, got {week_starts_on!r}")


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Elapsed time from ``start`` to ``end`` in 24-hour days, rounded up.

    Elapsed, not calendar, days: one microsecond past a whole day adds a day,
    zero stays zero and an end before the start gives zero or less.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    diff = F.unix_micros(e) - F.unix_micros(s)
    return F.ceil(diff / F.lit(MICROS_PER_DAY)).cast("bigint")
