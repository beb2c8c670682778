"""Change-time parsing: ISO 8601 and day-first texts, mixed in one column."""

from __future__ import annotations

import pytest

from flowmetrics.functions.timestamps import parse_change_time
from flow_tables import ts

PARSES = [
    ("4/8/2023 2:3:5", "2023-08-04 02:03:05"),
    ("15/09/2023", "2023-09-15"),
    ("15/09/2023 13:45:10", "2023-09-15 13:45:10"),
    ("2023-09-26", "2023-09-26"),
    ("2023-09-26 08:00:01", "2023-09-26 08:00:01"),
    ("2023-09-26T08:00:01", "2023-09-26 08:00:01"),
    ("2023-09-26T15:59:30.846+0200", "2023-09-26 13:59:30.846"),
    ("2024-01-15T09:00:00.000+0100", "2024-01-15 08:00:00"),
    (" 2023-09-26 08:00:01 ", "2023-09-26 08:00:01"),
]

REJECTS = [
    "25/09/23 22:27:00",
    "31/02/2023 00:00:00",
    "2023",
    "12:30:00",
    "",
    "soon",
    "\t2023-09-26",
    "2023-09-26\n",
    None,
]


@pytest.mark.parametrize("text,want", PARSES)
def test_parses(spark, text, want):
    df = spark.createDataFrame([(text,)], "changed_at string")
    (row,) = df.select(parse_change_time("changed_at").alias("t")).collect()
    assert row.t == ts(want)


def test_rejects(spark):
    df = spark.createDataFrame([(t,) for t in REJECTS], "changed_at string")
    got = [r.t for r in df.select(parse_change_time("changed_at").alias("t")).collect()]
    assert got == [None] * len(REJECTS)


def test_result_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame(
        [("2023-09-26T15:59:30.846+0200",), ("15/09/2023 10:00:00",)], "c string"
    )

    def micros():
        parsed = df.select(parse_change_time("c").alias("t"))
        return [r[0] for r in parsed.selectExpr("unix_micros(t)").collect()]

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        in_new_york = micros()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert in_new_york == micros()
