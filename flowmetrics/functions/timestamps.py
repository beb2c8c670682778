"""Change-time parsing as Spark column expressions.

Status logs arrive with change times as text in several shapes, often mixed
within one column: ISO 8601 (with or without a time, fraction and offset) and
day-first ``d/M/yyyy`` with an optional ``H:m:s``. Surrounding white space is
ignored; anything else does not parse.

Cost. One regular expression recognises both shapes over the whole text and,
in the same pass, rewrites a match into its fields joined by a separator;
``split`` turns that into an array, and the instant is built from its items.
In a projection, subexpression elimination evaluates the array once per row.
A filter on the instant, though, would be pushed below that projection with
the whole expression substituted into it, where nothing is shared, so
``with_change_time`` hands the instant up through a one-row ``inline``
generator that filters cannot pass. Everything stays JVM-side inside
whole-stage codegen. The instant comes from
``try_make_timestamp``, which yields NULL for dates or times that do not exist
(31 February, hour 24). Nothing depends on the session time zone: text
without an offset is read as UTC wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ISO 8601: date, optional 'T' or space plus HH:mm[:ss[.f{1,6}]], optional
# offset Z, +HH:MM or +HHMM (or minus).
ISO_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?"
    r"(Z|[+-]\d{2}:?\d{2})?)?$"
)

# Day-first: d/M/yyyy with an optional space and H:m:s, one or two digits each.
DAY_FIRST_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{1,2}):(\d{1,2}))?$"

# Both shapes in one pattern, spaces around them allowed: groups 1-8 are
# the ISO fields (year, month, day, hour, minute, second, fraction, offset),
# groups 9-14 the day-first ones (day, month, year, hour, minute, second).
CHANGE_TIME_PATTERN = (
    r"^ *(?:" + ISO_PATTERN[1:-1] + "|" + DAY_FIRST_PATTERN[1:-1] + r") *\z"
)

_SEP = "\u0001"
_GROUPS = 14
_REWRITE = _SEP.join(f"${i}" for i in range(1, _GROUPS + 1))
_PARSED = "__change_time_parsed"


def change_time_parts(col: Column | str) -> Column:
    """The 14 field texts of a recognised change time, else an array of one."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(F.regexp_replace(c, CHANGE_TIME_PATTERN, _REWRITE), _SEP)


def _int(text: Column) -> Column:
    return F.when(text != "", text.cast("int"))


def change_time_from_parts(parts: Column, raw: Column) -> Column:
    """The instant of a change time from ``change_time_parts`` of ``raw``."""
    p = [F.get(parts, i) for i in range(_GROUPS)]
    matched = (F.size(parts) == _GROUPS) & ~F.coalesce(raw.contains(_SEP), F.lit(True))
    iso = p[0] != ""
    year = F.when(iso, _int(p[0])).otherwise(_int(p[10]))
    month = F.when(iso, _int(p[1])).otherwise(_int(p[9]))
    day = F.when(iso, _int(p[2])).otherwise(_int(p[8]))
    hour = F.coalesce(F.when(iso, _int(p[3])).otherwise(_int(p[11])), F.lit(0))
    minute = F.coalesce(F.when(iso, _int(p[4])).otherwise(_int(p[12])), F.lit(0))
    second = F.coalesce(F.when(iso, _int(p[5])).otherwise(_int(p[13])), F.lit(0))
    fraction = F.when(iso, p[6]).otherwise(F.lit(""))
    seconds = F.concat(
        F.lpad(second.cast("string"), 2, "0"), F.lit("."), F.rpad(fraction, 6, "0")
    ).cast("decimal(8,6)")
    offset = F.when(iso, p[7]).otherwise(F.lit(""))
    digits = F.regexp_replace(offset, ":", "")
    off_h = F.substring(digits, 2, 2).cast("int")
    off_m = F.substring(digits, 4, 2).cast("int")
    naive = offset.isin("", "Z")
    zone = F.when(naive, F.lit("+00:00")).otherwise(
        F.concat(F.substring(digits, 1, 3), F.lit(":"), F.substring(digits, 4, 2))
    )
    ok = (
        matched
        & (hour <= 23)
        & (minute <= 59)
        & (second <= 59)
        & (naive | ((off_h <= 18) & (off_m <= 59)))
    )
    return F.when(ok, F.try_make_timestamp(year, month, day, hour, minute, seconds, zone))


def parse_change_time(col: Column | str) -> Column:
    """Parse mixed ISO / day-first change-time text to a ``timestamp``, as one expression.

    Returns NULL for NULL input and for text that is not entirely one of the
    accepted shapes or names a date or time that does not exist. Use it in a
    projection; to filter on the result, use ``with_change_time``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return change_time_from_parts(change_time_parts(c), c)


def with_change_time(df: DataFrame, column: str = "changed_at", out: str = "changed_at") -> DataFrame:
    """``df`` with ``out`` set to the parsed instant of text column ``column``.

    The instant is computed in one projection and passed through a one-row
    generator, so the pattern is matched once per row even when a filter on
    ``out`` follows. ``out`` may equal ``column``; it becomes the last column.
    """
    staged = df.withColumn(_PARSED, parse_change_time(column))
    rest = [F.col(c) for c in staged.columns if c not in (_PARSED, out)]
    one = F.array(F.struct(F.col(_PARSED).alias(out)))
    return staged.select(*rest, F.inline(one))
