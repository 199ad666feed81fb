"""Reference SQL (DuckDB dialect) for the timeline reports.

These statements restate, over the raw tables registered as views under their
own names, what the timeline jobs return.  Tests run them in DuckDB and
compare the results with the Spark jobs row for row.
"""

# Shared common table expressions: latest issue snapshots, unique change rows,
# merged hand-off events and the folded timeline ending at 2020-01-01.
TIMELINE_CTES = r"""
WITH issue_rows AS (
    SELECT id, key,
           try_strptime(fields.created, '%Y-%m-%dT%H:%M:%S.%g%z') AT TIME ZONE 'UTC' AS created,
           row_number() OVER (PARTITION BY id ORDER BY api_date_accessed DESC) AS rn
    FROM issues
), latest_issues AS (
    SELECT id, key, created FROM issue_rows WHERE rn = 1
), history_rows AS (
    SELECT *, row_number() OVER (PARTITION BY history_id ORDER BY api_date_accessed DESC) AS rn
    FROM change_events
), unique_histories AS (
    SELECT * FROM history_rows WHERE rn = 1
), item_rows AS (
    SELECT issue_key, history_id, author.key AS author,
           try_strptime(created, '%Y-%m-%dT%H:%M:%S.%g%z') AT TIME ZONE 'UTC' AS changed_at,
           TRY_CAST(history_id AS BIGINT) AS history_num,
           unnest(generate_series(0, len(items) - 1)) AS item_pos,
           items
    FROM unique_histories
), change_rows AS (
    SELECT issue_key, history_id, author, changed_at, history_num, item_pos,
           items[item_pos + 1].field AS field,
           items[item_pos + 1]."from" AS from_value,
           items[item_pos + 1].fromString AS from_string,
           items[item_pos + 1]."to" AS to_value,
           items[item_pos + 1].toString AS to_string
    FROM item_rows
), flow AS (
    SELECT c.*, i.created,
           row_number() OVER w AS rn,
           lag(author) OVER w AS prev_author,
           lag(field) OVER w AS prev_field,
           date_diff('second', lag(changed_at) OVER w, changed_at) AS gap
    FROM change_rows c JOIN latest_issues i ON c.issue_key = i.key
    WHERE c.field IN ('status', 'assignee') AND c.changed_at < TIMESTAMP '2020-01-01 00:00:00'
    WINDOW w AS (PARTITION BY c.issue_key ORDER BY changed_at, history_num, item_pos)
), flagged AS (
    SELECT *,
           coalesce(prev_author IS NOT NULL AND author = prev_author AND field <> prev_field
                    AND (gap % 86400) < 360, false) AS eligible
    FROM flow
), anchored AS (
    SELECT *, max(CASE WHEN NOT eligible THEN rn END)
                  OVER (PARTITION BY issue_key ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS anchor
    FROM flagged
), paired AS (
    SELECT *, (rn - anchor) % 2 = 1 AS absorbed,
           coalesce(lead((rn - anchor) % 2 = 1) OVER (PARTITION BY issue_key ORDER BY rn), false) AS pair,
           lead(field) OVER (PARTITION BY issue_key ORDER BY rn) AS n_field,
           lead(from_value) OVER (PARTITION BY issue_key ORDER BY rn) AS n_from_value,
           lead(from_string) OVER (PARTITION BY issue_key ORDER BY rn) AS n_from_string,
           lead(to_value) OVER (PARTITION BY issue_key ORDER BY rn) AS n_to_value,
           lead(to_string) OVER (PARTITION BY issue_key ORDER BY rn) AS n_to_string
    FROM anchored
), events AS (
    SELECT issue_key, created, changed_at AS event_at, author,
           row_number() OVER (PARTITION BY issue_key ORDER BY rn) AS event_no,
           field = 'status' OR (pair AND n_field = 'status') AS has_status,
           field = 'assignee' OR (pair AND n_field = 'assignee') AS has_assignee,
           CASE WHEN field = 'status' THEN from_string WHEN pair AND n_field = 'status' THEN n_from_string END AS from_status,
           CASE WHEN field = 'status' THEN to_string WHEN pair AND n_field = 'status' THEN n_to_string END AS to_status,
           CASE WHEN field = 'assignee' THEN from_value WHEN pair AND n_field = 'assignee' THEN n_from_value END AS from_assignee,
           CASE WHEN field = 'assignee' THEN to_value WHEN pair AND n_field = 'assignee' THEN n_to_value END AS to_assignee
    FROM paired WHERE NOT absorbed
), carried AS (
    SELECT *,
           max(event_no) OVER (PARTITION BY issue_key) AS last_no,
           bool_or(event_at < created) OVER (PARTITION BY issue_key) AS early,
           max(CASE WHEN has_status THEN event_no END) OVER before AS status_no,
           max(CASE WHEN has_assignee THEN event_no END) OVER before AS assignee_no,
           coalesce(lag(event_at) OVER (PARTITION BY issue_key ORDER BY event_no), created) AS date_from
    FROM events
    WINDOW before AS (PARTITION BY issue_key ORDER BY event_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), resolved AS (
    SELECT c.*,
           CASE WHEN c.status_no IS NULL THEN 'BACKLOG' ELSE s.to_status END AS carried_status,
           a.to_assignee AS carried_assignee
    FROM carried c
    LEFT JOIN events s ON s.issue_key = c.issue_key AND s.event_no = c.status_no
    LEFT JOIN events a ON a.issue_key = c.issue_key AND a.event_no = c.assignee_no
    WHERE NOT coalesce(c.early, false)
), timelines AS (
    SELECT issue_key AS key, CAST(event_no AS INTEGER) AS segment_no,
           CASE WHEN has_status THEN from_status ELSE carried_status END AS status,
           CASE WHEN has_assignee THEN from_assignee ELSE carried_assignee END AS assignee,
           date_from, event_at AS date_to,
           CAST(date_diff('second', date_from, event_at) AS BIGINT) AS seconds
    FROM resolved
    UNION ALL
    SELECT issue_key, CAST(event_no + 1 AS INTEGER),
           CASE WHEN has_status THEN to_status ELSE carried_status END,
           CASE WHEN has_assignee THEN to_assignee ELSE carried_assignee END,
           event_at, NULL::TIMESTAMP,
           CAST(date_diff('second', event_at, TIMESTAMP '2020-01-01 00:00:00') AS BIGINT)
    FROM resolved WHERE event_no = last_no
), quarter_closed AS (
    SELECT * FROM timelines
    WHERE date_to IS NOT NULL AND date_from >= TIMESTAMP '2019-10-01 00:00:00'
      AND date_to < TIMESTAMP '2020-01-01 00:00:00'
)
"""

TIMELINES_SQL = TIMELINE_CTES + "SELECT * FROM timelines"

# Issues left out of the timelines: every merged event dated before its issue's creation.
TIMELINE_QUARANTINE_SQL = TIMELINE_CTES + """
SELECT issue_key AS key, created, event_no, event_at,
       CAST(epoch(created) - epoch(event_at) AS BIGINT) AS seconds_early,
       author, from_status, to_status, from_assignee, to_assignee
FROM events WHERE event_at < created
"""

TIME_IN_STATUS_SQL = (
    TIMELINE_CTES
    + """
SELECT status, count(DISTINCT key) AS unique_issues, count(*) AS segments,
       count(*) - count(DISTINCT key) AS reassignments,
       avg(seconds / 86400.0) AS avg_days, max(seconds / 86400.0) AS max_days, min(seconds / 86400.0) AS min_days
FROM quarter_closed GROUP BY status
"""
)

TIME_BREAKDOWN_SQL = (
    TIMELINE_CTES
    + """
SELECT key, assignee, status, count(*) AS segments,
       avg(seconds / 86400.0) AS avg_days, max(seconds / 86400.0) AS max_days, min(seconds / 86400.0) AS min_days,
       avg(seconds / 3600.0) AS avg_hours, max(seconds / 3600.0) AS max_hours, min(seconds / 3600.0) AS min_hours
FROM quarter_closed GROUP BY key, assignee, status
"""
)

DISTINCT_STATUSES_SQL = TIMELINE_CTES + "SELECT DISTINCT status FROM timelines WHERE status IS NOT NULL"

# Latest issue attributes and the taxonomy, appended to the timeline expressions.
_ATTRS = """, issue_attr_rows AS (
    SELECT id, key, fields.issuetype.name AS issue_type, fields.priority.name AS priority,
           fields.status.name AS status,
           try_strptime(fields.resolutiondate, '%Y-%m-%dT%H:%M:%S.%g%z') AT TIME ZONE 'UTC' AS resolved_at,
           row_number() OVER (PARTITION BY id ORDER BY api_date_accessed DESC) AS rn
    FROM issues
), issue_attrs AS (
    SELECT key, issue_type, priority, status, resolved_at FROM issue_attr_rows WHERE rn = 1
), developers AS (
    SELECT DISTINCT user_key AS developer FROM accounts
    WHERE active AND lower(user_key) NOT LIKE '%addon%' AND lower(user_key) NOT LIKE 'id%'
), statuses AS (
    SELECT DISTINCT status FROM timelines WHERE status IS NOT NULL
), dev_closed AS (
    SELECT q.* FROM quarter_closed q JOIN developers d ON q.assignee = d.developer
), grid AS (
    SELECT d.developer, s.status, a.unique_issues, a.issues, a.issues - a.unique_issues AS reassignments,
           a.avg_days, a.max_days, a.min_days
    FROM developers d CROSS JOIN statuses s
    LEFT JOIN (SELECT assignee, status, count(DISTINCT key) AS unique_issues, count(*) AS issues,
                      avg(seconds / 86400.0) AS avg_days, max(seconds / 86400.0) AS max_days,
                      min(seconds / 86400.0) AS min_days
               FROM dev_closed GROUP BY assignee, status) a ON a.assignee = d.developer AND a.status = s.status
), held AS (
    SELECT assignee, key,
           greatest(CASE WHEN date_from = date_trunc('day', date_from) OR date_diff('day', date_from::DATE, date_to::DATE) > 1
                         THEN date_from::DATE ELSE date_from::DATE + 1 END, DATE '2019-10-01') AS first_day,
           least(date_to::DATE, DATE '2020-01-01') AS last_day
    FROM timelines WHERE assignee IS NOT NULL AND date_to IS NOT NULL
), per_day AS (
    SELECT DISTINCT assignee, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day, key
    FROM held WHERE first_day <= last_day
)
"""

_WITH = TIMELINE_CTES.rstrip() + _ATTRS

MAP_STATUSES_SQL = _WITH + """
SELECT t.key, t.segment_no, t.status, x.status_group FROM timelines t LEFT JOIN status_taxonomy x ON t.status = x.status
"""

FILTER_STATUS_GROUP_SQL = _WITH + """
SELECT t.* FROM timelines t WHERE t.status IN (SELECT status FROM status_taxonomy WHERE status_group = 'dev')
"""

DEVELOPER_METRICS_SQL = _WITH + """
SELECT assignee, count(DISTINCT t.key) AS unique_issues, count(*) AS issues,
       count(*) / count(DISTINCT t.key) - 1 AS degree_of_cycling,
       avg(seconds / 86400.0) AS avg_days, max(seconds / 86400.0) AS max_days, min(seconds / 86400.0) AS min_days,
       avg(seconds / 3600.0) AS avg_hours, max(seconds / 3600.0) AS max_hours, min(seconds / 3600.0) AS min_hours
FROM timelines t JOIN issue_attrs i ON t.key = i.key
WHERE assignee IS NOT NULL AND date_from >= TIMESTAMP '2019-10-01'
  AND (date_to IS NULL OR date_to < TIMESTAMP '2020-01-01')
  AND t.status IN (SELECT status FROM status_taxonomy WHERE status_group = 'dev')
GROUP BY assignee
HAVING avg(seconds / 3600.0) > 2 AND avg(seconds / 86400.0) <= 30
"""

DEVELOPER_STATUS_GRID_SQL = _WITH + "SELECT * FROM grid"

AVERAGE_DEVELOPER_SQL = _WITH + """
SELECT status, coalesce(avg(unique_issues), 0) AS unique_issues, coalesce(avg(issues), 0) AS issues,
       coalesce(avg(reassignments), 0) AS reassignments, coalesce(avg(avg_days), 0) AS avg_days,
       coalesce(avg(max_days), 0) AS max_days, coalesce(avg(min_days), 0) AS min_days,
       count(unique_issues) AS active, count(*) - count(unique_issues) AS idle, count(*) AS developers
FROM grid GROUP BY status
"""

ASSIGNED_PER_DAY_SQL = _WITH + "SELECT assignee, day, key FROM per_day"

DAYS_ASSIGNED_SQL = _WITH + """
SELECT p.assignee, p.key, count(*) AS days, i.priority, i.issue_type, i.status
FROM per_day p JOIN issue_attrs i ON p.key = i.key GROUP BY ALL
"""

DAILY_LOAD_SQL = _WITH + "SELECT assignee, day, count(DISTINCT key) AS issues FROM per_day GROUP BY ALL"

TICKET_STATUS_METRICS_SQL = _WITH + """
, active AS (
    SELECT DISTINCT c.issue_key AS key FROM change_rows c
    WHERE c.changed_at >= TIMESTAMP '2019-10-01' AND c.changed_at < TIMESTAMP '2020-01-01'
)
SELECT t.key, t.status, x.status_group, i.issue_type, i.priority, count(DISTINCT t.status) AS states,
       count(*) AS transitions, count(*) / count(DISTINCT t.status) - 1 AS degree_of_cycling,
       avg(seconds / 86400.0) AS avg_days, max(seconds / 86400.0) AS max_days, min(seconds / 86400.0) AS min_days,
       avg(seconds / 3600.0) AS avg_hours, max(seconds / 3600.0) AS max_hours, min(seconds / 3600.0) AS min_hours
FROM timelines t JOIN issue_attrs i ON t.key = i.key
LEFT JOIN status_taxonomy x ON t.status = x.status
WHERE t.key IN (SELECT key FROM active)
  AND i.resolved_at >= TIMESTAMP '2019-10-01' AND i.resolved_at < TIMESTAMP '2020-01-01'
GROUP BY t.key, t.status, x.status_group, i.issue_type, i.priority
HAVING avg(seconds / 3600.0) > 2 AND avg(seconds / 86400.0) <= 10
"""

MERGE_STATUS_GROUPS_SQL = _WITH + """
SELECT x.status_group, g.developer, g.status, g.unique_issues, g.issues, g.reassignments, g.avg_days
FROM grid g JOIN status_taxonomy x ON g.status = x.status
"""

DEVELOPER_QUARTER_REPORT_SQL = _WITH + """
SELECT x.status_group, coalesce(avg(unique_issues), 0) AS unique_issues, coalesce(avg(issues), 0) AS issues,
       coalesce(avg(reassignments), 0) AS reassignments, coalesce(avg(avg_days), 0) AS avg_days,
       count(DISTINCT CASE WHEN unique_issues IS NOT NULL THEN developer END) AS active,
       (SELECT count(*) FROM developers) AS developers
FROM grid g JOIN status_taxonomy x ON g.status = x.status GROUP BY x.status_group
"""

STATUS_RANKING_SQL = _WITH + """
SELECT status, avg_days, CAST(row_number() OVER (ORDER BY avg_days, status) AS INTEGER) AS rank FROM (
    SELECT status, coalesce(avg(avg_days), 0) AS avg_days FROM grid GROUP BY status
) WHERE avg_days > 0 AND avg_days < 20
"""

COMPARE_DEVELOPERS_SQL = _WITH + """
, ranked AS (
    SELECT developer, row_number() OVER (ORDER BY coalesce(sum(issues), 0) DESC, developer) AS r
    FROM grid GROUP BY developer
), per_status AS (
    SELECT g.status,
           coalesce(max(CASE WHEN r.r = 1 THEN g.avg_days END), 0) AS chosen_days,
           coalesce(max(CASE WHEN r.r = 2 THEN g.avg_days END), 0) AS other_days,
           coalesce(avg(g.avg_days), 0) AS average_days
    FROM grid g JOIN ranked r ON g.developer = r.developer GROUP BY g.status
)
SELECT status, chosen_days, other_days, average_days FROM per_status WHERE chosen_days > 0
"""

PERIOD_COMPARISON_SQL = _WITH + """
, periods AS (
    SELECT * FROM (VALUES (DATE '2019-01-01', TIMESTAMP '2019-01-01', TIMESTAMP '2019-04-01'),
                          (DATE '2019-04-01', TIMESTAMP '2019-04-01', TIMESTAMP '2019-07-01'),
                          (DATE '2019-07-01', TIMESTAMP '2019-07-01', TIMESTAMP '2019-10-01'),
                          (DATE '2019-10-01', TIMESTAMP '2019-10-01', TIMESTAMP '2020-01-01')) p(period_start, ps, pe)
), per_dev AS (
    SELECT p.period_start, t.assignee, t.status, avg(t.seconds / 86400.0) AS d
    FROM timelines t JOIN developers dv ON t.assignee = dv.developer
    JOIN periods p ON t.date_to IS NOT NULL AND t.date_from >= p.ps AND t.date_to < p.pe
    GROUP BY ALL
), per_status AS (
    SELECT period_start, status, avg(d) AS avg_days FROM per_dev GROUP BY ALL
)
SELECT s.status, p.period_start, coalesce(x.avg_days, 0) AS avg_days
FROM statuses s CROSS JOIN periods p
LEFT JOIN per_status x ON x.status = s.status AND x.period_start = p.period_start
"""

_SEGMENT_DAYS = _WITH + """
, vals AS (SELECT status, seconds / 3600.0 AS hours, seconds / 86400.0 AS days FROM quarter_closed)
"""

HISTOGRAM_WIDTH_SQL = _SEGMENT_DAYS + """
SELECT v.status, CAST(floor(hours / 5) AS BIGINT) AS bin, floor(hours / 5) * 5.0 AS bin_start, count(*) AS rows,
       any_value(f.n) AS facet_rows
FROM vals v JOIN (SELECT status, count(*) AS n FROM vals GROUP BY status) f ON v.status = f.status
GROUP BY v.status, floor(hours / 5)
"""

HISTOGRAM_BINS_SQL = _SEGMENT_DAYS + """
, s AS (SELECT status, min(days) AS lo, max(days) AS hi, avg(days) AS mean, count(*) AS n,
               (max(days) - min(days)) / 30 AS w FROM vals GROUP BY status)
SELECT v.status, CAST(CASE WHEN s.w = 0 THEN 1 ELSE least(floor((days - s.lo) / s.w) + 1, 30) END AS INTEGER) AS bin,
       s.lo + (CAST(CASE WHEN s.w = 0 THEN 1 ELSE least(floor((days - s.lo) / s.w) + 1, 30) END AS INTEGER) - 1) * s.w
           AS lower,
       CASE WHEN s.w = 0 THEN s.hi
            ELSE s.lo + CAST(least(floor((days - s.lo) / s.w) + 1, 30) AS INTEGER) * s.w END AS upper,
       count(*) AS rows, any_value(s.mean) AS mean, any_value(s.n) AS n
FROM vals v JOIN s ON v.status = s.status GROUP BY ALL
"""

DESCRIBE_DURATIONS_SQL = _SEGMENT_DAYS + """
SELECT status, count(days) AS count, avg(days) AS mean, stddev_samp(days) AS std, min(days) AS min,
       quantile_cont(days, 0.25) AS q25, quantile_cont(days, 0.5) AS median, quantile_cont(days, 0.75) AS q75,
       max(days) AS max
FROM vals GROUP BY status
"""
