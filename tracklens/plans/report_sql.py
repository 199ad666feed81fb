"""Reference SQL (DuckDB dialect) for the issue, change-log and ticket reports.

Each statement restates, over the raw tables registered as views under their
own names, what the matching report job returns; tests compare the two.
"""

# Latest snapshot per issue id with flat attributes; UTC and local-clock times.
ISSUE_CTES = r"""
WITH issue_rows AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY api_date_accessed DESC) AS rn FROM issues
), latest AS (
    SELECT id, key,
           try_strptime(fields.created, '%Y-%m-%dT%H:%M:%S.%g%z') AT TIME ZONE 'UTC' AS created,
           try_strptime(fields.resolutiondate, '%Y-%m-%dT%H:%M:%S.%g%z') AT TIME ZONE 'UTC' AS resolved_at,
           try_strptime(substr(fields.created, 1, 23), '%Y-%m-%dT%H:%M:%S.%g') AS created_local,
           try_strptime(substr(fields.resolutiondate, 1, 23), '%Y-%m-%dT%H:%M:%S.%g') AS resolved_local,
           fields.resolutiondate IS NOT NULL AS has_resolution_date,
           TRY_CAST(fields.duedate AS DATE) AS due_date,
           fields.issuetype.name AS issue_type, fields.priority.name AS priority,
           fields.status.name AS status, fields.resolution.name AS resolution,
           fields.reporter.key AS reporter, fields.assignee.key AS assignee,
           fields.watches.watchCount AS watchers,
           coalesce(fields.labels, []) AS labels,
           coalesce(list_transform(fields.components, lambda c: c.name), []) AS components,
           fields.customfield_10004 AS story_points,
           strptime(api_date_accessed, '%Y-%m-%d %H:%M:%S') AS accessed
    FROM issue_rows WHERE rn = 1
), history_rows AS (
    SELECT *, row_number() OVER (PARTITION BY history_id ORDER BY api_date_accessed DESC) AS rn FROM change_events
), changes AS (
    SELECT issue_key, history_id, author.key AS author,
           try_strptime(created, '%Y-%m-%dT%H:%M:%S.%g%z') AT TIME ZONE 'UTC' AS changed_at,
           unnest(items) AS item
    FROM history_rows WHERE rn = 1
), status_changes AS (
    SELECT issue_key, changed_at, item.fromString || ' -> ' || item.toString AS transition,
           year(changed_at) AS year,
           CASE WHEN month(changed_at) = 12 AND weekofyear(changed_at) = 1 THEN 53 ELSE weekofyear(changed_at) END AS week
    FROM changes WHERE item.field = 'status'
), comment_rows AS (
    SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY api_date_accessed DESC) AS rn FROM issue_comments
), scoped AS (
    SELECT * FROM latest WHERE key LIKE 'PRJ-%' AND issue_type IN ('Story', 'Bug', 'Task', 'Sub-task')
), activity AS (
    SELECT c.key, c.changes, m.comments FROM
        (SELECT issue_key AS key, count(*) AS changes FROM changes GROUP BY 1) c
        JOIN (SELECT issue_key AS key, count(DISTINCT comment_id) AS comments FROM comment_rows WHERE rn = 1
              GROUP BY 1) m ON c.key = m.key
)
"""

INGEST_ISSUES_SQL = ISSUE_CTES + """
SELECT id, key, created, resolved_at, due_date, issue_type, priority, status, resolution, reporter, assignee,
       watchers, labels, components, story_points, accessed FROM latest
"""

TICKET_PRIORITIES_SQL = ISSUE_CTES + "SELECT DISTINCT priority FROM latest"

TICKET_TYPES_SQL = ISSUE_CTES + "SELECT DISTINCT issue_type FROM latest"

TICKET_COUNTS_SQL = ISSUE_CTES + """
SELECT issue_type, priority,
       CASE WHEN resolution IS NULL AND status NOT IN ('Done', 'Cancelled', 'Released', 'Reverted')
            THEN 'No' ELSE 'Yes' END AS resolved,
       count(*) AS count
FROM latest GROUP BY ALL
"""

UNRESOLVED_AGE_SQL = ISSUE_CTES + """
SELECT key, issue_type, priority, created,
       CAST(date_diff('day', created::DATE, DATE '2020-01-01') AS INTEGER) AS days_unresolved
FROM latest
WHERE resolution IS NULL AND status NOT IN ('Done', 'Cancelled', 'Released', 'Reverted')
  AND created >= TIMESTAMP '2019-10-01' AND created < TIMESTAMP '2020-01-01'
"""

RESOLVED_OVERVIEW_SQL = ISSUE_CTES + """
SELECT sha256(s.key) AS key_hash, issue_type, priority, resolution, status, a.changes, a.comments, watchers,
       created_local AS created, resolved_local AS resolved_at,
       date_diff('day', created_local::DATE, resolved_local::DATE) AS days,
       date_diff('hour', date_trunc('hour', created_local), date_trunc('hour', resolved_local)) AS hours
FROM scoped s JOIN activity a ON s.key = a.key
WHERE resolved_local IS NOT NULL
"""

UNRESOLVED_OVERVIEW_SQL = ISSUE_CTES + """
SELECT sha256(s.key) AS key_hash, issue_type, priority, status, a.changes, a.comments, watchers,
       created_local AS created, date_diff('day', created_local::DATE, DATE '2020-01-04') AS days_open
FROM scoped s JOIN activity a ON s.key = a.key
WHERE resolution IS NULL AND resolved_local IS NULL
"""

RESOLUTION_SUMMARY_SQL = ISSUE_CTES + """
SELECT priority, status, resolution, count(*) AS count,
       avg(date_diff('day', created_local::DATE, coalesce(resolved_local, TIMESTAMP '2020-01-04')::DATE)) AS avg_days,
       avg(date_diff('hour', date_trunc('hour', created_local),
                     date_trunc('hour', coalesce(resolved_local, TIMESTAMP '2020-01-04')))) AS avg_hours
FROM scoped WHERE resolution IS NOT NULL GROUP BY ALL
"""

RESOLVED_BREAKDOWN_SQL = ISSUE_CTES + """
SELECT priority, CASE WHEN has_resolution_date THEN 'Yes' ELSE 'No' END AS resolved, count(*) AS count
FROM scoped GROUP BY ALL
"""

STORY_POINTS_SQL = ISSUE_CTES + """
SELECT key, created, issue_type, CAST(round(story_points) AS INTEGER) AS points
FROM latest WHERE key LIKE 'PRJ-%' AND story_points IS NOT NULL
"""

OVERDUE_SUMMARY_SQL = ISSUE_CTES + """
SELECT priority, count(*) AS issues_overdue, avg(overdue) AS avg_days_overdue FROM (
    SELECT priority, date_diff('day', due_date, DATE '2020-01-04') AS overdue FROM latest
    WHERE key LIKE 'PRJ-%' AND due_date IS NOT NULL AND NOT has_resolution_date
      AND status NOT IN ('Released', 'Done', 'Cancelled')
) WHERE overdue > 1 GROUP BY priority
"""

CATEGORY_COUNTS_SQL = ISSUE_CTES + """
SELECT 'cell' AS level, issue_type, priority, count(*) AS count FROM latest GROUP BY issue_type, priority
UNION ALL SELECT 'type', issue_type, NULL, count(*) FROM latest GROUP BY issue_type
UNION ALL SELECT 'all', NULL, NULL, count(*) FROM latest
"""

TRANSITION_FREQUENCY_SQL = ISSUE_CTES + """
SELECT transition, count(*) AS total_transitions FROM status_changes
WHERE changed_at >= TIMESTAMP '2019-10-01' AND changed_at < TIMESTAMP '2020-01-01'
GROUP BY transition ORDER BY total_transitions DESC, transition ASC NULLS LAST LIMIT 10
"""

WEEKLY_TRANSITION_REPORT_SQL = ISSUE_CTES + """
SELECT s.year, s.week, l.issue_type, s.transition, count(*) AS total_transitions
FROM status_changes s JOIN latest l ON s.issue_key = l.key
WHERE s.changed_at >= TIMESTAMP '2019-07-01' AND s.changed_at < TIMESTAMP '2020-01-01'
GROUP BY ALL
"""

ACTIVE_TICKET_KEYS_SQL = ISSUE_CTES + """
SELECT DISTINCT issue_key FROM changes
WHERE changed_at >= TIMESTAMP '2019-10-01' AND changed_at < TIMESTAMP '2020-01-01'
"""

ACTIVE_TICKETS_SQL = ISSUE_CTES + """
SELECT key, issue_type, priority, status, created FROM latest
WHERE key IN (SELECT issue_key FROM changes
              WHERE changed_at >= TIMESTAMP '2019-10-01' AND changed_at < TIMESTAMP '2020-01-01')
"""

ACTIVITY_MATRIX_SQL = ISSUE_CTES + """
SELECT author, item.field AS field, count(*) AS changes FROM changes
WHERE changed_at >= TIMESTAMP '2019-10-01' AND changed_at < TIMESTAMP '2020-01-01' AND author IS NOT NULL
GROUP BY ALL
"""

DEVELOPER_IDS_SQL = """
SELECT user_key FROM accounts
WHERE active AND lower(user_key) NOT LIKE '%addon%' AND lower(user_key) NOT LIKE 'id%'
"""

INVERT_STATUS_TAXONOMY_SQL = """
SELECT status_group, list_sort(list(DISTINCT status)) AS statuses FROM status_taxonomy GROUP BY status_group
"""

ISSUE_LINKS_SQL = ISSUE_CTES.replace("), latest AS (", """), link_rows AS (
    SELECT id AS id_from, key AS key_from, unnest(fields.issuelinks) AS l FROM issue_rows WHERE rn = 1
), latest AS (""") + """
SELECT id_from, key_from, l.type.name AS link_type,
       CASE WHEN l.inwardIssue IS NOT NULL THEN 'inward' ELSE 'outward' END AS relation_type,
       CASE WHEN l.inwardIssue IS NOT NULL THEN l.type.inward ELSE l.type.outward END AS relation,
       CASE WHEN l.inwardIssue IS NOT NULL THEN l.inwardIssue.id ELSE l.outwardIssue.id END AS id_to,
       CASE WHEN l.inwardIssue IS NOT NULL THEN l.inwardIssue.key ELSE l.outwardIssue.key END AS key_to
FROM link_rows
WHERE starts_with(CASE WHEN l.inwardIssue IS NOT NULL THEN l.inwardIssue.key ELSE l.outwardIssue.key END, 'PRJ-')
"""

POST_LOAD_AUDIT_SQL = """
SELECT 'issues' AS "check", count(DISTINCT id) AS value FROM issues
UNION ALL SELECT 'issue_rows', count(*) FROM issues
UNION ALL SELECT 'changed_issues', count(DISTINCT issue_key) FROM change_events
UNION ALL SELECT 'histories', count(DISTINCT history_id) FROM change_events
UNION ALL SELECT 'change_rows', count(*) FROM change_events
UNION ALL SELECT 'comments', count(DISTINCT comment_id) FROM issue_comments
UNION ALL SELECT 'accounts', count(*) FROM accounts
UNION ALL SELECT 'inactive_accounts', count(*) FILTER (WHERE NOT active) FROM accounts
"""
