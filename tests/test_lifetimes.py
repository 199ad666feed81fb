"""Halted issues, lifetimes and contradictory histories, against DuckDB and hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from table_checks import assert_same_rows

from tracklens.operators import lifetimes as operators
from tracklens.plans import lifetime_sql, lifetimes

REPORTS = [
    (lifetimes.halted_issues, lifetime_sql.HALTED_ISSUES_SQL),
    (lifetimes.issue_lifetimes, lifetime_sql.ISSUE_LIFETIMES_SQL),
    (lifetimes.history_contradictions, lifetime_sql.HISTORY_CONTRADICTIONS_SQL),
]


@pytest.mark.parametrize("report, sql", REPORTS)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_reports_match_sql(spark, request, report, sql, tables):
    folder = request.getfixturevalue(tables)
    assert assert_same_rows(report(spark, folder), sql, folder) > 0


def test_stays_join_equal_neighbours_and_rank_against_finished_ones(spark):
    day = lambda n: dt.datetime(2019, 10, n)
    # Made-up timelines: A is handed over within Busy, B and C have left Busy, D has never had a known status.
    rows = [("A", 1, "Open", None, 1, 2), ("A", 2, "Busy", "ann", 2, 4), ("A", 3, "Busy", "bob", 4, None),
            ("B", 1, "Busy", "ann", 1, 4), ("B", 2, "Done", "ann", 4, None), ("C", 1, "Busy", None, 1, 9), ("C", 2, "Open", None, 9, None),
            ("D", 1, None, "ann", 1, 2), ("D", 2, None, None, 2, None)]
    table = spark.createDataFrame([(k, n, s, a, day(f), t and day(t), ((t or 10) - f) * 86400) for k, n, s, a, f, t in rows],
                                  "key string, segment_no int, status string, assignee string, date_from timestamp_ntz, date_to timestamp_ntz, seconds bigint")
    issues = spark.createDataFrame([("A", None, "Busy"), ("B", None, "Done"), ("C", None, "Open"), ("D", None, None)], "key string, resolution string, status string")
    got = {r.key: tuple(r)[1:] for r in operators.halted_issues(table, issues).collect()}
    assert got == {"A": ("Busy", "bob", day(2), 8.0, 2, 0.5), "C": ("Open", None, day(9), 1.0, 1, 0.0), "D": (None, None, day(1), 9.0, 0, None)}


def test_open_issues_are_at_risk_until_their_age(spark):
    start, end = dt.datetime(2019, 1, 1), dt.datetime(2019, 1, 11)
    after = lambda days: start + dt.timedelta(days=days)
    rows = [("Bug", start, after(2)), ("Bug", start, after(5)), ("Bug", after(7), None), ("Bug", start, after(20)), ("Bug", after(3), after(1))]
    got = operators.issue_lifetimes(spark.createDataFrame(rows, "issue_type string, created timestamp_ntz, resolved_at timestamp_ntz"), end).collect()
    assert sorted((r.day, r.at_risk, r.resolved, r.open_share) for r in got) == [(2, 4, 1, 0.75), (5, 2, 1, 0.375)]
