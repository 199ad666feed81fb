"""Reference SQL (DuckDB dialect) for the reports on halted issues, lifetimes and contradictory histories."""

from tracklens.plans.report_sql import ISSUE_CTES
from tracklens.plans.timeline_sql import TIMELINE_CTES

HALTED_ISSUES_SQL = TIMELINE_CTES + """
, marked AS (
    SELECT *, CASE WHEN status IS NOT DISTINCT FROM lag(status) OVER (PARTITION BY key ORDER BY segment_no) THEN 0 ELSE 1 END AS moved
    FROM timelines
), numbered AS (
    SELECT *, sum(moved) OVER (PARTITION BY key ORDER BY segment_no) AS stay FROM marked
), stays AS (
    SELECT key, status, max(CASE WHEN date_to IS NULL THEN assignee END) AS assignee, min(date_from) AS since,
           sum(seconds) AS length, NOT bool_or(date_to IS NULL) AS ended
    FROM numbered GROUP BY key, stay, status
), present AS (
    SELECT * FROM stays WHERE NOT ended AND key IN (
        SELECT arg_max(key, api_date_accessed) FROM issues GROUP BY id
        HAVING arg_max(fields, api_date_accessed).resolution.name IS NULL
           AND coalesce(arg_max(fields, api_date_accessed).status.name NOT IN ('Done', 'Cancelled', 'Released', 'Reverted'), true))
)
SELECT p.key, p.status, p.assignee, p.since, p.length / 86400 AS days, count(f.key) AS finished,
       count(f.key) FILTER (f.length < p.length) / nullif(count(f.key), 0) AS longer_than
FROM present p LEFT JOIN stays f ON f.ended AND f.status IS NOT DISTINCT FROM p.status
GROUP BY p.key, p.status, p.assignee, p.since, p.length
"""

ISSUE_LIFETIMES_SQL = ISSUE_CTES + """
, watched AS (
    SELECT issue_type, coalesce(resolved_at < TIMESTAMP '2020-01-01', false) AS ended, created,
           CASE WHEN resolved_at < TIMESTAMP '2020-01-01' THEN resolved_at ELSE TIMESTAMP '2020-01-01' END AS until
    FROM latest WHERE created < TIMESTAMP '2020-01-01'
), aged AS (
    SELECT issue_type, ended, CAST(floor((epoch(until) - epoch(created)) / 86400) AS INTEGER) AS day FROM watched WHERE until >= created
), days AS (
    SELECT e.issue_type, e.day, count(*) AS resolved,
           (SELECT count(*) FROM aged a WHERE a.issue_type IS NOT DISTINCT FROM e.issue_type AND a.day >= e.day) AS at_risk
    FROM aged e WHERE ended GROUP BY e.issue_type, e.day
)
SELECT issue_type, day, at_risk, resolved,
       product(1 - resolved / at_risk) OVER (PARTITION BY issue_type ORDER BY day) AS open_share
FROM days
"""

HISTORY_CONTRADICTIONS_SQL = ISSUE_CTES + """
, sides AS (
    SELECT issue_id, issue_key, history_id, item.field AS field, pos - 1 AS item_pos, changed_at, TRY_CAST(history_id AS BIGINT) AS history_num,
           CASE item.field WHEN 'status' THEN item.fromString ELSE item."from" END AS was,
           CASE item.field WHEN 'status' THEN item.toString ELSE item."to" END AS became
    FROM (SELECT issue_id, issue_key, history_id, unnest(items) AS item, generate_subscripts(items, 1) AS pos,
                 try_strptime(created, '%Y-%m-%dT%H:%M:%S.%g%z') AT TIME ZONE 'UTC' AS changed_at
          FROM history_rows WHERE rn = 1)
    WHERE item.field IN ('status', 'assignee')
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY issue_id, field ORDER BY changed_at, history_num, item_pos) AS n FROM sides
), final AS (
    SELECT o.issue_id, o.field, max(o.n) AS n FROM ordered o JOIN latest l ON l.id = o.issue_id WHERE o.changed_at <= l.accessed GROUP BY ALL
)
SELECT b.issue_key, b.field, 'gap' AS problem, b.history_id, b.item_pos, b.changed_at, a.became AS expected, b.was AS found
FROM ordered a JOIN ordered b ON a.issue_id = b.issue_id AND a.field = b.field AND b.n = a.n + 1
WHERE a.became IS DISTINCT FROM b.was
UNION ALL
SELECT o.issue_key, o.field, 'end', o.history_id, o.item_pos, o.changed_at, o.became, CASE o.field WHEN 'status' THEN l.status ELSE l.assignee END
FROM ordered o JOIN final USING (issue_id, field, n) JOIN latest l ON l.id = o.issue_id
WHERE o.became IS DISTINCT FROM CASE o.field WHEN 'status' THEN l.status ELSE l.assignee END
"""
