"""DuckDB SQL stating what each query returns, for checking the Spark jobs.

Each constant is a complete query over the landed tables registered as views
under their names (``status_log``, ``boards``, ...). The SQL is written to
follow the definitions directly, row by row and frame by frame, without any
of the Spark plans' partitioning tricks, so that agreement between the two is
evidence that those tricks change nothing. Shared steps are common table
expressions assembled from the fragments below.
"""

from __future__ import annotations

# Change-time text: ISO 8601 (optional time, fraction, offset) or day-first
# d/M/yyyy with an optional H:m:s; anything else does not parse.
_ISO_RE = r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:?\d{2})?)?$"
_DAY_RE = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{1,2}):(\d{1,2}))?$"


def _parse(col: str) -> str:
    """SQL expression: instant (naive UTC timestamp) of change-time text ``col``."""
    t = f"regexp_replace({col}, '^ +| +$', '', 'g')"
    iso = f"""
      CASE WHEN regexp_matches({t}, '{_ISO_RE}') THEN
        try_strptime(
          regexp_extract({t}, '{_ISO_RE}', 1) || '-' || regexp_extract({t}, '{_ISO_RE}', 2) || '-' ||
          regexp_extract({t}, '{_ISO_RE}', 3) || ' ' ||
          coalesce(nullif(regexp_extract({t}, '{_ISO_RE}', 4), ''), '00') || ':' ||
          coalesce(nullif(regexp_extract({t}, '{_ISO_RE}', 5), ''), '00') || ':' ||
          coalesce(nullif(regexp_extract({t}, '{_ISO_RE}', 6), ''), '00') || '.' ||
          rpad(regexp_extract({t}, '{_ISO_RE}', 7), 6, '0'),
          '%Y-%m-%d %H:%M:%S.%f')
        - CASE WHEN regexp_extract({t}, '{_ISO_RE}', 8) IN ('', 'Z') THEN INTERVAL 0 MINUTE
               ELSE (CASE WHEN substr(regexp_extract({t}, '{_ISO_RE}', 8), 1, 1) = '-' THEN -1 ELSE 1 END)
                    * (CAST(substr(replace(regexp_extract({t}, '{_ISO_RE}', 8), ':', ''), 2, 2) AS INTEGER) * 60
                       + CAST(substr(replace(regexp_extract({t}, '{_ISO_RE}', 8), ':', ''), 4, 2) AS INTEGER))
                    * INTERVAL 1 MINUTE END
      END"""
    day = f"""
      CASE WHEN regexp_matches({t}, '{_DAY_RE}') THEN
        try_strptime(
          regexp_extract({t}, '{_DAY_RE}', 3) || '-' || lpad(regexp_extract({t}, '{_DAY_RE}', 2), 2, '0') || '-' ||
          lpad(regexp_extract({t}, '{_DAY_RE}', 1), 2, '0') || ' ' ||
          lpad(coalesce(nullif(regexp_extract({t}, '{_DAY_RE}', 4), ''), '0'), 2, '0') || ':' ||
          lpad(coalesce(nullif(regexp_extract({t}, '{_DAY_RE}', 5), ''), '0'), 2, '0') || ':' ||
          lpad(coalesce(nullif(regexp_extract({t}, '{_DAY_RE}', 6), ''), '0'), 2, '0'),
          '%Y-%m-%d %H:%M:%S')
      END"""
    return f"coalesce({iso}, {day})"


PARSED = f"""
parsed AS (
  SELECT ticket_id, project_key, from_status, to_status,
         {_parse('changed_at')} AS changed_at, issue_type
  FROM status_log WHERE ticket_id IS NOT NULL
),
transitions AS (SELECT * FROM parsed WHERE changed_at IS NOT NULL)"""

FLAGS = """
flags AS (
  SELECT project_key, upper(status_name) AS status,
         bool_or(upper(lane) = 'WIP') AS is_wip, bool_or(upper(lane) = 'DONE') AS is_done
  FROM boards WHERE status_name IS NOT NULL GROUP BY ALL
),
classified AS (
  SELECT t.ticket_id, t.project_key, t.from_status, t.to_status, t.changed_at,
         coalesce(f.is_wip, false) AS is_wip, coalesce(f.is_done, false) AS is_done
  FROM transitions t LEFT JOIN flags f
    ON t.project_key = f.project_key AND upper(t.to_status) = f.status
)"""

LIFECYCLE = """
lifecycle AS (
  SELECT project_key, ticket_id,
         min(changed_at) FILTER (WHERE is_wip) AS timestamp_start,
         max(changed_at) FILTER (WHERE is_done) AS timestamp_end
  FROM classified GROUP BY project_key, ticket_id
  HAVING min(changed_at) FILTER (WHERE is_wip) IS NOT NULL
),
cycle AS (
  SELECT *, CAST(ceil((epoch_us(timestamp_end) - epoch_us(timestamp_start)) / 86400000000.0) AS BIGINT) AS cycletime
  FROM lifecycle
),
done AS (SELECT * FROM cycle WHERE timestamp_end IS NOT NULL)"""

BASE = f"WITH {PARSED},\n{FLAGS},\n{LIFECYCLE}"


def _up(x: str) -> str:
    return f"CAST(ceil(round({x}, 6)) AS BIGINT)"


def _weekly(by: str, week_expr: str, source: str = "done", approx: bool = False) -> str:
    """Gap-filled weekly metrics over ``source`` grouped by ``by`` (may be empty)."""
    keys = f"{by}, " if by else ""
    join_on = " AND ".join([f"s.{k.strip()} IS NOT DISTINCT FROM o.{k.strip()}" for k in by.split(",") if k.strip()] + ["s.startdate = o.startdate"])
    sel = ", ".join([f"s.{k.strip()}" for k in by.split(",") if k.strip()])
    sel = f"{sel}, " if sel else ""
    return f"""
weeks AS (SELECT *, {week_expr} AS startdate FROM {source}),
observed AS (
  SELECT {keys}startdate, {_up('quantile_cont(cycletime, 0.5)')} AS cycletime_p50,
         {_up('quantile_cont(cycletime, 0.85)')} AS cycletime_p85, count(ticket_id) AS throughput
  FROM weeks GROUP BY ALL
),
bounds AS (SELECT {keys}min(startdate) AS lo, max(startdate) AS hi FROM observed GROUP BY ALL),
spine AS (
  SELECT {keys}CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS startdate FROM bounds
)
SELECT {sel}s.startdate, CAST(s.startdate + 6 AS DATE) AS enddate,
       o.cycletime_p50, o.cycletime_p85, o.throughput
FROM spine s LEFT JOIN observed o ON {join_on}"""


# Reporting week of a finish: Sunday-to-Saturday weeks labelled by their Monday.
SUNDAY_WEEK = "CAST(CAST(timestamp_end AS DATE) + CAST(1 - dayofweek(CAST(timestamp_end AS DATE)) AS INTEGER) AS DATE)"
MONDAY_WEEK = "CAST(date_trunc('week', CAST(timestamp_end AS DATE)) AS DATE)"
PLUS2_WEEK = (
    "CAST(CAST(timestamp_end + INTERVAL 2 HOUR AS DATE)"
    " + CAST(1 - dayofweek(CAST(timestamp_end + INTERVAL 2 HOUR AS DATE)) AS INTEGER) AS DATE)"
)


def _rolling(partition: str, days: int) -> str:
    part = f"PARTITION BY {partition} " if partition else ""
    w = f"({part}ORDER BY timestamp_end RANGE BETWEEN INTERVAL {days} DAY PRECEDING AND CURRENT ROW)"
    return f"""
SELECT project_key, ticket_id, timestamp_start, timestamp_end, cycletime,
       {_up(f'quantile_cont(cycletime, 0.5) OVER {w}')} AS median_cycletime,
       {_up(f'quantile_cont(cycletime, 0.85) OVER {w}')} AS p85_cycletime,
       count(*) OVER {w} AS throughput
FROM done"""


NORMALIZE_TIMESTAMPS = f"""WITH {PARSED}
SELECT ticket_id, project_key, from_status, to_status, changed_at FROM transitions"""

TIMESTAMP_REJECTS = f"""
SELECT ticket_id, project_key, to_status, changed_at, loaded_at FROM status_log
WHERE ticket_id IS NOT NULL AND ({_parse('changed_at')}) IS NULL"""

TRANSITION_DEDUP = f"""WITH {PARSED}
SELECT DISTINCT ticket_id, project_key, from_status, to_status, changed_at FROM transitions"""

TRANSITION_CSV_SCAN = """
SELECT ticket_id, project_key, from_status, to_status, changed_at FROM status_log
WHERE NOT (ticket_id IS NULL AND to_status IS NULL AND changed_at IS NULL)"""

CLASSIFY_TRANSITIONS = f"""WITH {PARSED},\n{FLAGS}
SELECT * FROM classified"""

WIP_TRANSITIONS = f"""WITH {PARSED},\n{FLAGS}
SELECT ticket_id, project_key, from_status, to_status, changed_at FROM classified WHERE is_wip"""

DONE_TRANSITIONS = f"""WITH {PARSED},\n{FLAGS}
SELECT ticket_id, project_key, from_status, to_status, changed_at FROM classified WHERE is_done"""

TICKET_START = f"""WITH {PARSED},\n{FLAGS}
SELECT project_key, ticket_id, min(changed_at) AS timestamp_start
FROM classified WHERE is_wip GROUP BY ALL"""

TICKET_END = f"""WITH {PARSED},\n{FLAGS}
SELECT project_key, ticket_id, max(changed_at) AS timestamp_end
FROM classified WHERE is_done GROUP BY ALL"""

TICKET_LIFECYCLE = f"""{BASE}
SELECT project_key, ticket_id, timestamp_start, timestamp_end FROM lifecycle"""

CYCLE_TIME = f"""{BASE}
SELECT project_key, ticket_id, timestamp_start, timestamp_end, cycletime FROM cycle"""

OPEN_TICKETS = f"""{BASE}
SELECT project_key, ticket_id, timestamp_start FROM lifecycle WHERE timestamp_end IS NULL"""

DONE_WITHOUT_WIP = f"""WITH {PARSED},\n{FLAGS}
SELECT project_key, ticket_id,
       min(changed_at) FILTER (WHERE is_done) AS first_done,
       max(changed_at) FILTER (WHERE is_done) AS last_done
FROM classified GROUP BY ALL
HAVING bool_or(is_done) AND NOT bool_or(is_wip)"""

NEGATIVE_CYCLE_TIMES = f"""{BASE}
SELECT project_key, ticket_id, timestamp_start, timestamp_end, cycletime FROM cycle
WHERE timestamp_end < timestamp_start"""

REOPENED_TICKETS = f"""WITH {PARSED},\n{FLAGS}
SELECT project_key, ticket_id,
       min(changed_at) FILTER (WHERE is_done) AS first_done,
       max(changed_at) FILTER (WHERE is_done) AS last_done,
       count(DISTINCT changed_at) FILTER (WHERE is_done) AS done_entries
FROM classified GROUP BY ALL
HAVING max(changed_at) FILTER (WHERE is_wip) > min(changed_at) FILTER (WHERE is_done)"""

TICKET_WEEK = f"""{BASE}
SELECT project_key, ticket_id, timestamp_end, {SUNDAY_WEEK} AS startdate,
       CAST({SUNDAY_WEEK} + 6 AS DATE) AS enddate
FROM done"""

LIFECYCLE_SUMMARY = f"""WITH {PARSED},\n{FLAGS},
per_ticket AS (
  SELECT project_key, ticket_id,
         min(changed_at) FILTER (WHERE is_wip) AS s, max(changed_at) FILTER (WHERE is_done) AS e
  FROM classified GROUP BY ALL
)
SELECT project_key, count(DISTINCT ticket_id) AS tickets,
       count(*) FILTER (WHERE s IS NOT NULL) AS started,
       count(*) FILTER (WHERE s IS NOT NULL AND e IS NOT NULL) AS finished,
       count(*) FILTER (WHERE s IS NOT NULL AND e IS NULL) AS still_open,
       count(*) FILTER (WHERE s IS NULL AND e IS NOT NULL) AS done_without_wip,
       count(*) FILTER (WHERE e < s) AS negative
FROM per_ticket GROUP BY ALL"""

ROLLING_METRICS = f"{BASE}\n{_rolling('project_key', 7)}"
ROLLING_METRICS_PORTFOLIO = f"{BASE}\n{_rolling('', 7)}"
ROLLING_METRICS_LOOKBACK_14 = f"{BASE}\n{_rolling('project_key', 14)}"
ROLLING_THROUGHPUT = f"""{BASE}
SELECT project_key, ticket_id, timestamp_end,
       count(*) OVER (PARTITION BY project_key ORDER BY timestamp_end
                      RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND CURRENT ROW) AS throughput
FROM done"""

CYCLE_TIME_PERCENTILES_BY_PROJECT = f"""{BASE}
SELECT project_key, count(*) AS tickets,
       {_up('quantile_cont(cycletime, 0.5)')} AS cycletime_p50,
       {_up('quantile_cont(cycletime, 0.85)')} AS cycletime_p85
FROM done GROUP BY ALL"""

CYCLE_TIME_HISTOGRAM = f"""{BASE}
SELECT project_key, cycletime, count(*) AS tickets FROM done GROUP BY ALL"""

CYCLE_TIME_SCATTER = f"""{BASE}
SELECT project_key, ticket_id, CAST(timestamp_end AS DATE) AS finish_date, cycletime FROM done"""

WEEKLY_METRICS = f"{BASE},\n{_weekly('project_key', SUNDAY_WEEK)}"
WEEKLY_METRICS_PORTFOLIO = f"{BASE},\n{_weekly('', SUNDAY_WEEK)}"
WEEKLY_METRICS_MONDAY = f"{BASE},\n{_weekly('project_key', MONDAY_WEEK)}"
WEEKLY_METRICS_OFFSET_TZ = f"{BASE},\n{_weekly('project_key', PLUS2_WEEK)}"
WEEKLY_THROUGHPUT = f"""SELECT project_key, startdate, enddate, throughput FROM ({WEEKLY_METRICS})"""
WEEKLY_METRICS_OBSERVED = f"""SELECT * FROM ({WEEKLY_METRICS}) WHERE throughput IS NOT NULL"""
THROUGHPUT_HISTOGRAM = f"""SELECT project_key, throughput, count(*) AS weeks FROM ({WEEKLY_METRICS}) GROUP BY ALL"""
WEEK_SPINE = f"""SELECT project_key, startdate, enddate FROM ({WEEKLY_METRICS})"""
SERIES_BOUNDS = f"""
SELECT project_key, min(startdate) AS first_week, max(startdate) AS last_week,
       count(*) AS weeks, count(*) FILTER (WHERE throughput IS NULL) AS empty_weeks
FROM ({WEEKLY_METRICS}) GROUP BY ALL"""

WEEKLY_METRICS_BY_ISSUE_TYPE = f"""{BASE},
types AS (SELECT project_key, ticket_id, max(issue_type) AS issue_type FROM transitions GROUP BY ALL),
typed AS (SELECT d.*, t.issue_type FROM done d JOIN types t USING (project_key, ticket_id)),
{_weekly('project_key, issue_type', SUNDAY_WEEK, 'typed')}"""

DISTINCT_STATUSES = """
SELECT DISTINCT project_key, upper(to_status) AS status FROM status_log WHERE ticket_id IS NOT NULL"""

KNOWN_STATUSES = """
SELECT DISTINCT board_id, project_key, upper(status_name) AS status FROM boards
WHERE status_name IS NOT NULL AND upper(lane) IN ('TODO', 'WIP', 'DONE')"""

_UNDEFINED = """
SELECT DISTINCT s.project_key, upper(s.to_status) AS status FROM status_log s
WHERE s.ticket_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM boards b
  WHERE b.project_key = s.project_key AND upper(b.lane) IN ('TODO', 'WIP', 'DONE', 'IGNORE')
    AND upper(b.status_name) = upper(s.to_status))"""
UNDEFINED_STATUSES = _UNDEFINED

STATUS_GATE = f"""
WITH projects AS (
  SELECT project_key, bool_or(to_status IS NULL) AS has_null_status
  FROM status_log WHERE ticket_id IS NOT NULL GROUP BY ALL
), undefined AS (SELECT project_key, status, 1 AS hit FROM ({_UNDEFINED}))
SELECT p.project_key, count(u.hit) = 0 AS passed,
       coalesce(list_sort(list(u.status) FILTER (WHERE u.status IS NOT NULL)), []::VARCHAR[]) AS undefined,
       p.has_null_status
FROM projects p LEFT JOIN undefined u ON p.project_key IS NOT DISTINCT FROM u.project_key
GROUP BY p.project_key, p.has_null_status"""

BOARD_STATUS_FLAGS = """
SELECT board_id, project_key, upper(status_name) AS status,
       bool_or(upper(lane) = 'TODO') AS is_todo, bool_or(upper(lane) = 'WIP') AS is_wip,
       bool_or(upper(lane) = 'DONE') AS is_done, bool_or(upper(lane) = 'IGNORE') AS is_ignored
FROM boards WHERE status_name IS NOT NULL GROUP BY ALL"""

BOARD_LANE_CONFLICTS = """
SELECT board_id, project_key, upper(status_name) AS status, list_sort(list(DISTINCT upper(lane))) AS lanes
FROM boards WHERE status_name IS NOT NULL GROUP BY ALL HAVING count(DISTINCT upper(lane)) >= 2"""

STATUS_FREQUENCY = """
SELECT project_key, upper(to_status) AS status, count(*) AS transitions, count(DISTINCT ticket_id) AS tickets
FROM status_log WHERE ticket_id IS NOT NULL GROUP BY ALL"""

BOARD_COVERAGE = """
WITH l AS (SELECT project_key, count(*) AS log_rows FROM status_log WHERE ticket_id IS NOT NULL GROUP BY ALL),
b AS (SELECT project_key, count(DISTINCT board_id) AS boards FROM boards GROUP BY ALL)
SELECT coalesce(l.project_key, b.project_key) AS project_key, b.project_key IS NOT NULL AS has_board,
       coalesce(l.log_rows, 0) AS log_rows, coalesce(b.boards, 0) AS boards
FROM l FULL JOIN b ON l.project_key IS NOT DISTINCT FROM b.project_key"""

ISSUE_SCAN = """
SELECT page_no, issue_id, key, fields.project AS project, fields.issuetype AS issuetype,
       CAST(coalesce(len(changelog.histories), 0) AS BIGINT) AS histories,
       CAST(coalesce((SELECT sum(len(list_filter(coalesce(h.items, []), lambda i: i.field = 'status')))
                      FROM (SELECT unnest(changelog.histories) AS h)), 0) AS BIGINT) AS status_items
FROM issue_pages"""

# The saved filter named 'Delivery overview': lowest-id favourite with exactly that name.
_SCOPED = """
chosen AS (
  SELECT * FROM saved_filters WHERE favourite AND filter_name = 'Delivery overview'
  ORDER BY filter_id LIMIT 1
),
scoped AS (
  SELECT i.* FROM issue_pages i, chosen f
  WHERE list_contains(f.project_keys, i.fields.project)
    AND (f.issue_types IS NULL OR list_contains(f.issue_types, i.fields.issuetype))
)"""

ISSUE_SCOPE = f"""WITH {_SCOPED}
SELECT page_no, issue_id, key, fields.project AS project, fields.issuetype AS issuetype FROM scoped"""


def _flat(source: str) -> str:
    return f"""
hist AS (SELECT key, fields.project AS project, unnest(changelog.histories) AS h FROM {source}),
items AS (SELECT key, project, h.created AS created, unnest(h.items) AS i FROM hist),
flat AS (
  SELECT key AS ticket_id, project AS project_key, i.fromString AS from_status,
         i.toString AS to_status, {_parse('created')} AS changed_at
  FROM items WHERE i.field = 'status'
)"""


FLATTEN_CHANGELOG = f"""WITH {_flat('issue_pages')}
SELECT * FROM flat WHERE changed_at IS NOT NULL"""

CHANGELOG_EXTRACT = f"""WITH {_SCOPED}, {_flat('scoped')}
SELECT ticket_id, from_status, to_status, changed_at FROM flat WHERE changed_at IS NOT NULL"""

ISSUE_PAGE_REPEATS = """
SELECT issue_id, arg_min(key, page_no) AS key, count(*) AS copies, list_sort(list(DISTINCT page_no)) AS pages
FROM issue_pages GROUP BY issue_id HAVING count(*) >= 2"""

CHANGELOG_EXPORT_LOAD = f"""
SELECT ticket_id, from_status, to_status, {_parse('changed_at')} AS changed_at FROM changelog_rows
WHERE ({_parse('changed_at')}) IS NOT NULL"""

TRANSITION_INGEST = f"""WITH {PARSED}, {_flat('issue_pages')}
SELECT ticket_id, from_status, to_status, changed_at, 'status_log' AS source FROM transitions
UNION ALL
SELECT ticket_id, from_status, to_status, {_parse('changed_at')}, 'changelog_rows' FROM changelog_rows
WHERE ({_parse('changed_at')}) IS NOT NULL
UNION ALL
SELECT ticket_id, from_status, to_status, changed_at, 'issue_pages' FROM flat WHERE changed_at IS NOT NULL"""

TRANSITION_EXPORT = NORMALIZE_TIMESTAMPS
TICKET_REPORT = ROLLING_METRICS
WEEKLY_REPORT = WEEKLY_METRICS

FLOW_METRICS_REPORT = f"""{BASE},
rejected AS (
  SELECT project_key FROM ({_UNDEFINED})
  UNION SELECT project_key FROM parsed WHERE changed_at IS NULL
  UNION SELECT project_key FROM parsed WHERE project_key IS NULL
  UNION SELECT project_key FROM parsed p
        WHERE NOT EXISTS (SELECT 1 FROM boards b WHERE b.project_key = p.project_key)
),
rolled AS ({_rolling('project_key', 7)})
SELECT * FROM rolled r
WHERE NOT EXISTS (SELECT 1 FROM rejected x WHERE x.project_key IS NOT DISTINCT FROM r.project_key)"""

def _undefined_over(source: str) -> str:
    """Distinct undefined (project, upper-cased status) pairs of transition CTE ``source``."""
    return f"""
SELECT DISTINCT s.project_key, upper(s.to_status) AS status FROM {source} s
WHERE NOT EXISTS (
  SELECT 1 FROM boards b
  WHERE b.project_key = s.project_key AND upper(b.lane) IN ('TODO', 'WIP', 'DONE', 'IGNORE')
    AND upper(b.status_name) = upper(s.to_status))"""


def _gate_over(source: str) -> str:
    """Rejected projects of transition CTE ``source``: an undefined status or no board."""
    return f"""
rejected AS (
  SELECT project_key FROM ({_undefined_over(source)})
  UNION SELECT project_key FROM {source} p
        WHERE NOT EXISTS (SELECT 1 FROM boards b WHERE b.project_key = p.project_key)
)"""


ISSUE_FLOW_REPORT = f"""WITH {_flat('issue_pages')},
transitions AS (SELECT * FROM flat WHERE changed_at IS NOT NULL),
{FLAGS},
{LIFECYCLE},
{_gate_over('transitions')},
rolled AS ({_rolling('project_key', 7)})
SELECT * FROM rolled r
WHERE NOT EXISTS (SELECT 1 FROM rejected x WHERE x.project_key IS NOT DISTINCT FROM r.project_key)"""

CHANGELOG_FLOW_REPORT = f"""WITH transitions AS (
  SELECT ticket_id, split_part(ticket_id, '-', 1) AS project_key, from_status, to_status,
         {_parse('changed_at')} AS changed_at
  FROM changelog_rows WHERE ({_parse('changed_at')}) IS NOT NULL
),
{FLAGS},
{LIFECYCLE},
{_gate_over('transitions')},
kept AS (
  SELECT * FROM done d
  WHERE NOT EXISTS (SELECT 1 FROM rejected x WHERE x.project_key IS NOT DISTINCT FROM d.project_key)
),
{_weekly('project_key', PLUS2_WEEK, 'kept')}"""


BOARD_WEEKLY_METRICS = f"""WITH board_issues AS (
  SELECT b.board_id, i.key, i.changelog
  FROM (SELECT DISTINCT board_id, filter_id FROM boards) b
  JOIN saved_filters f ON f.filter_id = b.filter_id
  JOIN issue_pages i ON list_contains(f.project_keys, i.fields.project)
   AND (f.issue_types IS NULL OR list_contains(f.issue_types, i.fields.issuetype))
),
hist AS (SELECT board_id, key, unnest(changelog.histories) AS h FROM board_issues),
items AS (SELECT board_id, key, h.created AS created, unnest(h.items) AS i FROM hist),
flat AS (
  SELECT board_id, key AS ticket_id, i.toString AS to_status, {_parse('created')} AS changed_at
  FROM items WHERE i.field = 'status'
),
board_flags AS (
  SELECT board_id, upper(status_name) AS status,
         bool_or(upper(lane) = 'WIP') AS is_wip, bool_or(upper(lane) = 'DONE') AS is_done
  FROM boards WHERE status_name IS NOT NULL GROUP BY ALL
),
classified AS (
  SELECT t.board_id, t.ticket_id, t.changed_at,
         coalesce(f.is_wip, false) AS is_wip, coalesce(f.is_done, false) AS is_done
  FROM flat t LEFT JOIN board_flags f ON t.board_id = f.board_id AND upper(t.to_status) = f.status
  WHERE t.changed_at IS NOT NULL
),
lifecycle AS (
  SELECT board_id, ticket_id,
         min(changed_at) FILTER (WHERE is_wip) AS timestamp_start,
         max(changed_at) FILTER (WHERE is_done) AS timestamp_end
  FROM classified GROUP BY board_id, ticket_id
  HAVING min(changed_at) FILTER (WHERE is_wip) IS NOT NULL
),
done AS (
  SELECT *, CAST(ceil((epoch_us(timestamp_end) - epoch_us(timestamp_start)) / 86400000000.0) AS BIGINT) AS cycletime
  FROM lifecycle WHERE timestamp_end IS NOT NULL
),
{_weekly('board_id', SUNDAY_WEEK)}"""


ISSUE_WEEKLY_REPORT = f"""WITH {_flat('issue_pages')},
transitions AS (SELECT * FROM flat WHERE changed_at IS NOT NULL),
{FLAGS},
{LIFECYCLE},
{_gate_over('transitions')},
kept AS (
  SELECT * FROM done d
  WHERE NOT EXISTS (SELECT 1 FROM rejected x WHERE x.project_key IS NOT DISTINCT FROM d.project_key)
),
{_weekly('project_key', SUNDAY_WEEK, 'kept')}"""

CHANGELOG_TICKET_REPORT = f"""WITH transitions AS (
  SELECT ticket_id, split_part(ticket_id, '-', 1) AS project_key, from_status, to_status,
         {_parse('changed_at')} AS changed_at
  FROM changelog_rows WHERE ({_parse('changed_at')}) IS NOT NULL
),
{FLAGS},
{LIFECYCLE},
{_gate_over('transitions')},
rolled AS ({_rolling('project_key', 7)})
SELECT * FROM rolled r
WHERE NOT EXISTS (SELECT 1 FROM rejected x WHERE x.project_key IS NOT DISTINCT FROM r.project_key)"""

# One board for all tickets of the changelog export, given as lists of status names.
SINGLE_BOARD_REPORT = f"""WITH boards AS (
  SELECT '' AS project_key, 'TODO' AS lane, unnest(['Backlog', 'To Do']) AS status_name
  UNION ALL SELECT '', 'WIP', unnest(['In Progress', 'Review', 'QA'])
  UNION ALL SELECT '', 'DONE', 'Done'
  UNION ALL SELECT '', 'IGNORE', unnest(['Blocked', 'Not Needed'])
),
transitions AS (
  SELECT ticket_id, '' AS project_key, from_status, to_status, {_parse('changed_at')} AS changed_at FROM changelog_rows
),
{FLAGS},
{LIFECYCLE},
rolled AS ({_rolling('', 7)})
SELECT ticket_id, timestamp_start, timestamp_end, cycletime, median_cycletime, p85_cycletime, throughput FROM rolled
WHERE NOT EXISTS (SELECT 1 FROM transitions WHERE changed_at IS NULL) AND NOT EXISTS ({_undefined_over('transitions')})"""

LEAD_TIME_REPORT = f"""WITH {_flat('issue_pages')},
transitions AS (SELECT * FROM flat WHERE changed_at IS NOT NULL),
{FLAGS},
{LIFECYCLE},
{_gate_over('transitions')},
created AS (
  SELECT fields.project AS project_key, key AS ticket_id, min({_parse('fields.created')}) AS created_at
  FROM issue_pages GROUP BY ALL
),
timed AS (
  SELECT d.project_key, {SUNDAY_WEEK} AS startdate,
         ceil((epoch_us(timestamp_end) - epoch_us(created_at)) / 86400000000.0) AS lead,
         ceil((epoch_us(timestamp_start) - epoch_us(created_at)) / 86400000000.0) AS wait
  FROM done d LEFT JOIN created c ON c.project_key = d.project_key AND c.ticket_id = d.ticket_id
  WHERE NOT EXISTS (SELECT 1 FROM rejected x WHERE x.project_key IS NOT DISTINCT FROM d.project_key)
),
bounds AS (SELECT project_key, min(startdate) AS lo, max(startdate) AS hi FROM timed GROUP BY ALL),
spine AS (SELECT project_key, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS startdate FROM bounds)
SELECT s.project_key, s.startdate, CAST(s.startdate + 6 AS DATE) AS enddate,
       {_up('quantile_cont(lead, 0.5)')} AS leadtime_p50, {_up('quantile_cont(lead, 0.85)')} AS leadtime_p85,
       {_up('quantile_cont(wait, 0.5)')} AS waittime_p50, {_up('quantile_cont(wait, 0.85)')} AS waittime_p85
FROM spine s LEFT JOIN timed t ON t.project_key = s.project_key AND t.startdate = s.startdate
GROUP BY s.project_key, s.startdate"""

LIFECYCLE_COMPACTION = """
SELECT DISTINCT * FROM (
  SELECT * FROM lifecycle_versions
  QUALIFY rank() OVER (PARTITION BY project_key, ticket_id ORDER BY version DESC, written_at DESC) = 1
)"""

TIME_IN_STATUS = f"""WITH copies AS (
  SELECT issue_id, fields.project AS project_key, changelog.histories AS histories FROM issue_pages
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY fetched_at DESC, page_no DESC) = 1
),
hist AS (SELECT issue_id, project_key, unnest(histories) AS h, generate_subscripts(histories, 1) AS h_no FROM copies),
items AS (
  SELECT issue_id, project_key, h_no, h.created AS created, unnest(h.items) AS i, generate_subscripts(h.items, 1) AS i_no FROM hist
),
changes AS (SELECT *, {_parse('created')} AS entered FROM items WHERE i.field = 'status'),
stays AS (
  SELECT project_key, upper(i.toString) AS status, entered,
         lead(entered) OVER (PARTITION BY issue_id ORDER BY entered, h_no, i_no) AS gone
  FROM changes WHERE entered IS NOT NULL
),
hours AS (
  SELECT project_key, status, ceil((epoch_us(gone) - epoch_us(entered)) / 3600000000.0) AS hours FROM stays WHERE gone IS NOT NULL
)
SELECT project_key, status, count(*) AS stays,
       {_up('quantile_cont(hours, 0.5)')} AS hours_p50, {_up('quantile_cont(hours, 0.85)')} AS hours_p85
FROM hours GROUP BY ALL"""

CUMULATIVE_FLOW = f"""{BASE},
dated AS (SELECT project_key, CAST(timestamp_start AS DATE) AS s, CAST(timestamp_end AS DATE) AS e FROM lifecycle),
spans AS (SELECT project_key, min(s) AS lo, max(greatest(s, coalesce(e, s))) AS hi FROM dated GROUP BY ALL),
days AS (SELECT project_key, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM spans)
SELECT project_key, day, count(*) FILTER (WHERE s <= day) AS started,
       count(*) FILTER (WHERE s <= day AND e <= day) AS finished,
       count(*) FILTER (WHERE s <= day AND (e IS NULL OR e > day)) AS in_progress
FROM days JOIN dated USING (project_key) GROUP BY ALL"""

AGING_WORK = f"""{BASE},
pace AS (SELECT project_key, {_up('quantile_cont(cycletime, 0.85)')} AS cycletime_p85 FROM done GROUP BY ALL),
aged AS (
  SELECT project_key, ticket_id, timestamp_start,
         CAST(ceil((epoch_us((SELECT max(changed_at) FROM transitions)) - epoch_us(timestamp_start)) / 86400000000.0) AS BIGINT) AS age
  FROM lifecycle WHERE timestamp_end IS NULL
)
SELECT a.*, cycletime_p85, age > cycletime_p85 AS overdue FROM aged a LEFT JOIN pace USING (project_key)"""

HISTORY_BREAKS = f"""WITH ingested AS ({TRANSITION_INGEST}),
changes AS (
  SELECT DISTINCT source, ticket_id, changed_at, upper(from_status) AS from_status, upper(to_status) AS to_status FROM ingested
),
instants AS (
  SELECT source, ticket_id, changed_at,
         coalesce(list_sort(list(DISTINCT to_status) FILTER (WHERE to_status IS NOT NULL)), []::VARCHAR[]) AS led_to
  FROM changes GROUP BY ALL
),
earlier AS (
  SELECT source, ticket_id, changed_at, lag(led_to) OVER (PARTITION BY source, ticket_id ORDER BY changed_at) AS left_in FROM instants
)
SELECT source, ticket_id, changed_at, from_status, to_status, left_in
FROM changes c JOIN earlier USING (source, ticket_id, changed_at)
WHERE from_status IS NOT NULL AND left_in IS NOT NULL AND NOT list_contains(left_in, from_status)
  AND NOT EXISTS (
    SELECT 1 FROM changes o
    WHERE o.source = c.source AND o.ticket_id = c.ticket_id AND o.changed_at = c.changed_at AND o.to_status = c.from_status
      AND (o.from_status IS DISTINCT FROM c.from_status OR o.to_status IS DISTINCT FROM c.to_status)
  )"""

# Every week's lifecycles from the rows loaded before it closed.
WEEKLY_REPORT_REVISIONS = f"""{BASE},
loaded AS (
  SELECT l.project_key, l.ticket_id, l.loaded_at, {_parse('l.changed_at')} AS changed_at, f.is_wip, f.is_done
  FROM status_log l JOIN flags f ON f.project_key = l.project_key AND f.status = upper(l.to_status)
  WHERE l.ticket_id IS NOT NULL
),
current AS (
  SELECT project_key, {SUNDAY_WEEK} AS startdate, {_up('quantile_cont(cycletime, 0.5)')} AS cycletime_p50,
         {_up('quantile_cont(cycletime, 0.85)')} AS cycletime_p85, count(*) AS throughput
  FROM done GROUP BY ALL
),
weeks AS (
  SELECT DISTINCT CAST(CAST(changed_at AS DATE) + CAST(1 - dayofweek(CAST(changed_at AS DATE)) AS INTEGER) AS DATE) AS startdate
  FROM loaded WHERE is_done AND changed_at IS NOT NULL
),
known AS (
  SELECT w.startdate AS week, project_key, ticket_id,
         min(changed_at) FILTER (WHERE is_wip) AS timestamp_start, max(changed_at) FILTER (WHERE is_done) AS timestamp_end
  FROM weeks w JOIN loaded l ON l.loaded_at < CAST(w.startdate + 6 AS TIMESTAMP) AND l.changed_at IS NOT NULL
  GROUP BY ALL
),
reported AS (
  SELECT project_key, week AS startdate,
         {_up('quantile_cont(ceil((epoch_us(timestamp_end) - epoch_us(timestamp_start)) / 86400000000.0), 0.5)')} AS reported_p50,
         {_up('quantile_cont(ceil((epoch_us(timestamp_end) - epoch_us(timestamp_start)) / 86400000000.0), 0.85)')} AS reported_p85,
         count(*) AS reported_throughput
  FROM known WHERE timestamp_start IS NOT NULL AND timestamp_end IS NOT NULL AND {SUNDAY_WEEK} = week
  GROUP BY ALL
)
SELECT project_key, startdate, CAST(startdate + 6 AS DATE) AS enddate, reported_p50, reported_p85,
       coalesce(reported_throughput, 0) AS reported_throughput, cycletime_p50, cycletime_p85, coalesce(throughput, 0) AS throughput
FROM reported FULL JOIN current USING (project_key, startdate)"""


ORACLE_SQL = {
    "normalize_timestamps": NORMALIZE_TIMESTAMPS,
    "timestamp_rejects": TIMESTAMP_REJECTS,
    "transition_dedup": TRANSITION_DEDUP,
    "transition_csv_scan": TRANSITION_CSV_SCAN,
    "transition_export": TRANSITION_EXPORT,
    "classify_transitions": CLASSIFY_TRANSITIONS,
    "wip_transitions": WIP_TRANSITIONS,
    "done_transitions": DONE_TRANSITIONS,
    "ticket_start": TICKET_START,
    "ticket_end": TICKET_END,
    "ticket_lifecycle": TICKET_LIFECYCLE,
    "cycle_time": CYCLE_TIME,
    "open_tickets": OPEN_TICKETS,
    "done_without_wip": DONE_WITHOUT_WIP,
    "negative_cycle_times": NEGATIVE_CYCLE_TIMES,
    "reopened_tickets": REOPENED_TICKETS,
    "ticket_week": TICKET_WEEK,
    "lifecycle_summary": LIFECYCLE_SUMMARY,
    "rolling_metrics": ROLLING_METRICS,
    "rolling_metrics_portfolio": ROLLING_METRICS_PORTFOLIO,
    "rolling_metrics_lookback_14": ROLLING_METRICS_LOOKBACK_14,
    "rolling_throughput": ROLLING_THROUGHPUT,
    "ticket_report": TICKET_REPORT,
    "flow_metrics_report": FLOW_METRICS_REPORT,
    "issue_flow_report": ISSUE_FLOW_REPORT,
    "changelog_flow_report": CHANGELOG_FLOW_REPORT,
    "board_weekly_metrics": BOARD_WEEKLY_METRICS,
    "cycle_time_percentiles_by_project": CYCLE_TIME_PERCENTILES_BY_PROJECT,
    "cycle_time_histogram": CYCLE_TIME_HISTOGRAM,
    "cycle_time_scatter": CYCLE_TIME_SCATTER,
    "weekly_metrics": WEEKLY_METRICS,
    "weekly_report": WEEKLY_REPORT,
    "weekly_metrics_portfolio": WEEKLY_METRICS_PORTFOLIO,
    "weekly_metrics_monday": WEEKLY_METRICS_MONDAY,
    "weekly_metrics_offset_tz": WEEKLY_METRICS_OFFSET_TZ,
    "weekly_throughput": WEEKLY_THROUGHPUT,
    "weekly_metrics_observed": WEEKLY_METRICS_OBSERVED,
    "throughput_histogram": THROUGHPUT_HISTOGRAM,
    "week_spine": WEEK_SPINE,
    "series_bounds": SERIES_BOUNDS,
    "weekly_metrics_by_issue_type": WEEKLY_METRICS_BY_ISSUE_TYPE,
    "distinct_statuses": DISTINCT_STATUSES,
    "known_statuses": KNOWN_STATUSES,
    "undefined_statuses": UNDEFINED_STATUSES,
    "status_gate": STATUS_GATE,
    "board_status_flags": BOARD_STATUS_FLAGS,
    "board_lane_conflicts": BOARD_LANE_CONFLICTS,
    "status_frequency": STATUS_FREQUENCY,
    "board_coverage": BOARD_COVERAGE,
    "issue_scan": ISSUE_SCAN,
    "issue_scope": ISSUE_SCOPE,
    "flatten_changelog": FLATTEN_CHANGELOG,
    "changelog_extract": CHANGELOG_EXTRACT,
    "issue_page_repeats": ISSUE_PAGE_REPEATS,
    "changelog_export_load": CHANGELOG_EXPORT_LOAD,
    "transition_ingest": TRANSITION_INGEST,
    "issue_weekly_report": ISSUE_WEEKLY_REPORT,
    "changelog_ticket_report": CHANGELOG_TICKET_REPORT,
    "single_board_report": SINGLE_BOARD_REPORT,
    "lead_time_report": LEAD_TIME_REPORT,
    "lifecycle_compaction": LIFECYCLE_COMPACTION,
    "time_in_status": TIME_IN_STATUS,
    "cumulative_flow": CUMULATIVE_FLOW,
    "aging_work": AGING_WORK,
    "history_breaks": HISTORY_BREAKS,
    "weekly_report_revisions": WEEKLY_REPORT_REVISIONS,
}
