"""Scans and sinks: CSV logs, nested issue pages, exported changelogs, reports."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest

from flowmetrics.operators.scope import issue_scope, saved_filter
from flowmetrics.operators.transitions import normalize_timestamps
from flowmetrics.sources import readers, search_pages
from flowmetrics.sources.sinks import read_report, write_report
from flow_tables import ts

ISSUE_SCHEMA = (
    "page_no bigint, start_at bigint, issue_id bigint, key string, "
    "fields struct<summary:string, issuetype:string, project:string, status:string, "
    "labels:array<string>, created:string>, "
    "changelog struct<histories:array<struct<id:string, created:string, author:string, "
    "items:array<struct<field:string, fieldtype:string, fromString:string, toString:string>>>>>"
)
FILTER_SCHEMA = (
    "filter_id bigint, filter_name string, owner string, favourite boolean, jql string, "
    "project_keys array<string>, issue_types array<string>"
)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="flowmetrics-test-")


def _issue(page, issue_id, key, project, itype, histories):
    fields = ("s", itype, project, "Done", [], "2023-09-01T10:00:00.000+0200")
    return (page, page * 100, issue_id, key, fields, (histories,) if histories is not None else None)


def test_flatten_keeps_status_items_only(spark):
    items = [("status", "jira", "Open", "Closed"), ("Status", "custom", "a", "b"), ("assignee", "jira", None, "x")]
    issues = spark.createDataFrame(
        [
            _issue(0, 1, "TEST-123", "TEST", "Story", [("1", "2023-09-26T15:59:30.846+0200", "me", items)]),
            _issue(0, 2, "TEST-124", "TEST", "Story", []),
            _issue(0, 3, "TEST-125", "TEST", "Story", None),
        ],
        ISSUE_SCHEMA,
    )
    rows = readers.flatten_changelog(issues).collect()
    assert [(r.ticket_id, r.from_status, r.to_status, r.changed_at) for r in rows] == [
        ("TEST-123", "Open", "Closed", ts("2023-09-26 13:59:30.846"))
    ]
    (scan,) = readers.issue_scan(issues).where("issue_id = 1").collect()
    assert (scan.histories, scan.status_items) == (1, 1)


def test_issue_scope_by_exact_favourite_name(spark):
    issues = spark.createDataFrame(
        [
            _issue(0, 1, "WEB-1", "WEB", "Bug", []),
            _issue(0, 2, "API-1", "API", "Story", []),
            _issue(0, 3, "WEB-2", "WEB", "Story", []),
        ],
        ISSUE_SCHEMA,
    )
    filters = spark.createDataFrame(
        [
            (7, "Web team", "a", True, "project = WEB AND type = Bug", ["WEB"], ["Bug"]),
            (8, "Web team", "b", True, "project = API", ["API"], None),
            (9, "web team", "c", True, "project = WEB", ["WEB"], None),
            (10, "Hidden", "d", False, "project = WEB", ["WEB"], None),
        ],
        FILTER_SCHEMA,
    )
    assert saved_filter(filters, "Web team").filter_id == 7
    assert [r.key for r in issue_scope(issues, filters, "Web team").collect()] == ["WEB-1"]
    with pytest.raises(ValueError):
        saved_filter(filters, "Hidden")
    with pytest.raises(ValueError):
        saved_filter(filters, "Web team ")


def test_csv_scan_binds_by_name_and_skips_blank_lines(spark, scratch):
    path = os.path.join(scratch, "log.csv")
    with open(path, "w") as fh:
        fh.write("summary,to_status,ticket_id,changed_at,project_key,extra\n")
        fh.write("a,In Progress,P-1,15/09/2023 10:00:00,P,x\n")
        fh.write(",,,,,\n")
        fh.write("b,Done ,P-1,2023-09-16,P,y\n")
    rows = readers.read_transitions(spark, path).collect()
    assert [(r.ticket_id, r.to_status, r.changed_at) for r in rows] == [
        ("P-1", "In Progress", "15/09/2023 10:00:00"),
        ("P-1", "Done ", "2023-09-16"),
    ]


def test_transition_csv_round_trip_is_exact(spark, scratch):
    rows = [
        ("P-1", "P", None, "Done ", "2023-09-26T15:59:30.846123+0200"),
        ("P-2", "P", " To Do", "In Progress", "2023-09-26 01:02:03"),
    ]
    log = spark.createDataFrame(
        rows, "ticket_id string, project_key string, from_status string, to_status string, changed_at string"
    )
    parsed = normalize_timestamps(log)
    out = os.path.join(scratch, f"export-{uuid.uuid4().hex}")
    write_report(parsed, out, ["changed_at", "ticket_id"], fmt="csv")
    back = normalize_timestamps(readers.read_transitions(spark, out, "csv"))
    assert sorted(back.collect()) == sorted(parsed.collect())
    assert [r.ticket_id for r in back.collect()] == ["P-2", "P-1"]


def test_changelog_export_parses_offsets(spark):
    rows = spark.createDataFrame(
        [
            ("MOB-1", None, "In Progress", "2024-07-01T10:00:00.000+0200"),
            ("MOB-1", "In Progress", "DONE", "2024-01-10T10:00:00.500+0100"),
            ("MOB-2", None, "Done", "yesterday"),
        ],
        "ticket_id string, from_status string, to_status string, changed_at string",
    )
    got = readers.changelog_export_load(rows).collect()
    assert [r.changed_at for r in got] == [ts("2024-07-01 08:00"), ts("2024-01-10 09:00:00.5")]
    assert [r.ticket_id for r in readers.changelog_export_rejects(rows).collect()] == ["MOB-2"]


def test_page_repeats(spark):
    issues = spark.createDataFrame(
        [_issue(0, 1, "WEB-1", "WEB", "Bug", []), _issue(1, 1, "WEB-1", "WEB", "Bug", []), _issue(1, 2, "WEB-2", "WEB", "Bug", [])],
        ISSUE_SCHEMA,
    )
    (row,) = readers.issue_page_repeats(issues).collect()
    assert (row.issue_id, row.copies, row.pages) == (1, 2, [0, 1])


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_report_reads_back_unchanged(spark, scratch, fmt):
    texts = ["", None, "A\nB", "A\r\nB\r", 'say "hi"', '"', "back\\slash\\", '\\"', " spaces ", ",", "#1", "null", "\\N", "ü漢😀", "'", "\t"]
    report = spark.createDataFrame(
        [(t, ts("2024-01-02 03:04:05.000006"), i, None) for i, t in enumerate(texts)],
        "ticket_id string, timestamp_end timestamp, throughput bigint, summary string",
    )
    path = os.path.join(scratch, f"report-{fmt}")
    write_report(report, path, ["throughput"], fmt=fmt)
    back = read_report(spark, path, report, fmt=fmt)
    assert back.schema == report.schema
    assert [tuple(r) for r in back.orderBy("throughput").collect()] == [tuple(r) for r in report.collect()]


# Search answers made up for the test, some of them damaged on purpose.
ANSWERS = {
    "page1.json": """{
  "startAt": 0,
  "issues": [
    {"key": "WEB-1", "fields": {"project": {"key": "WEB", "id": "7"}}, "changelog": {"histories": [
      {"created": "2023-09-26T15:59:30.846+0200", "items": [
        {"field": "status", "fromString": null, "toString": " Line\\nbreak "},
        {"field": "Status", "fromString": "a", "toString": "b"}]}]}},
    {"key": "WEB-2", "fields": {"project": "WEB"}, "changelog": {"histories": [
      {"created": "2023-09-25T10:00:00.000+0000", "items": [{"field": "status", "fromString": "", "toString": "Done"}]}]}},
    {"key": "WEB-3", "fields": {"project": "WEB"}, "changelog": null}
  ]
}""",
    "no issues.json": '{"errorMessages": ["try later"]}',
    "cut.json": '{"issues": [{"key": "WEB-4", "changelog": {"histor',
    "two.json": '{"issues": []}\n{"issues": []}',
    "other type.json": '{"issues": [{"key": "WEB-5", "changelog": "see attachment"}]}',
    "login.json": "<html>Please log in</html>",
}


def test_search_answers_with_many_issues(spark, scratch):
    os.mkdir(os.path.join(scratch, "answers"))
    for name, text in ANSWERS.items():
        with open(os.path.join(scratch, "answers", name), "w") as file:
            file.write(text)
    pages = os.path.join(scratch, "answers")
    got = search_pages.import_search_pages(spark, pages, os.path.join(scratch, "out"))
    assert [tuple(r) for r in got.orderBy("changed_at").collect()] == [
        ("WEB-2", "WEB", "", "Done", ts("2023-09-25 10:00")),
        ("WEB-1", "WEB", None, " Line\nbreak ", ts("2023-09-26 13:59:30.846")),
    ]
    unreadable = spark.read.parquet(os.path.join(scratch, "out", "unreadable")).collect()
    assert sorted(os.path.basename(r.path).replace("%20", " ") for r in unreadable) == ["cut.json", "login.json", "other type.json", "two.json"]
    with pytest.raises(ValueError, match="cut.json"):
        search_pages.import_search_pages(spark, pages, os.path.join(scratch, "strict"), must_read_all=True)
    assert not os.path.exists(os.path.join(scratch, "strict", "transitions"))
