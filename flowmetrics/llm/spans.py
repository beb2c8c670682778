"""Where patterns match in a text, as column expressions.

Positions count code points from 0, ends are exclusive. Matches are the leftmost
ones that don't overlap, as a regular-expression search finds them one by one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A text has under 2**31 bytes, and a match and the gap before it take over 4.
DOUBLINGS = 29
BLOCK = 256


def running_sum(numbers: Column) -> Column:
    """The sums of an array's beginnings, in a number of steps that is the logarithm of its size."""
    return _running(numbers, lambda x, before: x + F.coalesce(before, F.lit(0)))


def running_max(numbers: Column) -> Column:
    """The largest numbers of an array's beginnings, in as many steps."""
    return _running(numbers, F.greatest)


def _running(numbers: Column, joined: Callable[[Column, Column], Column]) -> Column:
    for power in range(DOUBLINGS):
        numbers = F.transform(F.array(numbers), _doubling(1 << power, joined))[0]
    return numbers


def _doubling(step: int, joined: Callable[[Column, Column], Column]) -> Callable[[Column], Column]:
    """Joins to each entry the one ``step`` places before it, if the array is that long."""

    def added(some: Column) -> Column:
        return F.transform(some, lambda x, i: joined(x, F.get(some, i - step)))

    return lambda some: F.when(F.size(some) > step, added(some)).otherwise(some)


def found(text: Column, pattern: str) -> Column:
    """What ``pattern`` matches, ``texts``, and how long the text before each match and after the last is, ``gaps``."""
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.length(g))
    return F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("texts"), gaps.alias("gaps"))


def located(matches: Column) -> Column:
    """The result of ``found`` as an array of ``start``, ``end`` and ``text`` in order."""
    texts, gaps = matches["texts"], matches["gaps"]
    ends = running_sum(F.transform(texts, lambda t, i: F.get(gaps, i) + F.length(t)))
    return F.zip_with(texts, ends, lambda t, end: F.struct((end - F.length(t)).alias("start"), end.alias("end"), t.alias("text")))


def all_located(matches: list[Column]) -> Column:
    """An array with the spans of several results of ``found``."""
    return F.transform(F.array(*matches), located)


def with_reach(rows: DataFrame, spans: Column, places: Column) -> DataFrame:
    """``rows`` with ``reach``: for each of the ascending ``places`` how far the spans that start before it reach, 0 if none do.

    Both are merged by one sort, so that long arrays cost hardly more for each entry than short ones.
    """
    # At equal places those asked for come first.
    marks = F.transform(places, lambda p: F.struct(p.alias("at"), F.lit(0).alias("end")))
    starts = F.transform(spans, lambda s: F.struct(s["start"].alias("at"), s["end"].alias("end")))
    merged = rows.withColumn("_ends", F.array_sort(F.concat(marks, starts))["end"])
    farthest = merged.withColumn("reach", running_max(F.col("_ends")))
    asked = F.zip_with("_ends", "reach", lambda end, far: F.when(end == 0, far))
    return farthest.withColumn("reach", F.array_compact(asked)).drop("_ends")


def named(kind: str, spans: Column) -> Column:
    """Spans as an array of ``kind:start:end``."""
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def _cut(blocks: Column, start: Column, end: Column) -> Column:
    """A part of a text given in blocks of ``BLOCK`` characters, without reading the text before it."""
    first = F.floor(start / BLOCK).cast("int")
    count = F.floor(end / BLOCK).cast("int") - first + 1
    return F.substring(F.array_join(F.slice(blocks, first + 1, count), ""), start % BLOCK + 1, end - start)


def replaced(text: Column, marks: Column) -> Column:
    """``text`` with spans replaced.

    Args:
        marks: an array of ``start``, ``end`` and ``mark``, sorted. Spans that
            overlap are replaced together by the mark of the first.
    """

    # Each part is bound to a name, so that nested calls compute it once.
    def joined(bound: Column) -> Column:
        blocks, spans, ends = bound["blocks"], bound["spans"], bound["ends"]

        def piece(span: Column, i: Column) -> Column:
            before = F.coalesce(F.get(ends, i - 1), F.lit(0))
            return F.when(span["start"] >= before, F.concat(_cut(blocks, before, span["start"]), span["mark"])).otherwise("")

        last = F.coalesce(F.get(ends, F.size(ends) - 1), F.lit(0))
        return F.concat(F.array_join(F.transform(spans, piece), ""), _cut(blocks, last, bound["length"]))

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    ends = running_max(F.transform(marks, lambda s: s["end"]))
    bound = F.struct(blocks.alias("blocks"), marks.alias("spans"), ends.alias("ends"), F.length(text).alias("length"))
    return F.transform(F.array(bound), joined)[0]
