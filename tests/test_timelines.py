"""Timeline build and the reports over it, against DuckDB and hand-worked cases."""

from __future__ import annotations

import datetime as dt

from table_checks import assert_same_rows

from tracklens.functions.times import Interval
from tracklens.operators import timeline
from tracklens.operators.handoffs import merge_handoffs
from tracklens.plans import timeline_sql, timelines


def test_time_in_status_matches_sql(spark, sf001):
    n = assert_same_rows(timelines.quarter_time_in_status(spark, sf001), timeline_sql.TIME_IN_STATUS_SQL, sf001)
    assert n > 5


def test_timelines_match_sql(spark, sf001):
    from tracklens.sources.tracker import Tracker

    built = Tracker(spark, sf001).timelines(timelines.IV_TO)
    assert assert_same_rows(built, timeline_sql.TIMELINES_SQL, sf001) > 1000


def test_time_breakdown_matches_sql(spark, sf001):
    assert_same_rows(timelines.quarter_time_breakdown(spark, sf001), timeline_sql.TIME_BREAKDOWN_SQL, sf001)


def test_odd_tables_match_sql(spark, odd):
    assert_same_rows(timelines.quarter_time_in_status(spark, odd), timeline_sql.TIME_IN_STATUS_SQL, odd)


def _changes(spark, rows):
    """Hand-written status/assignee change rows of one issue (made up for the test)."""
    schema = (
        "issue_key string, author string, changed_at timestamp_ntz, history_num bigint, item_pos int, "
        "field string, from_value string, from_string string, to_value string, to_string string"
    )
    base = dt.datetime(2019, 10, 1)
    data = []
    for i, (minute, author, field, frm, to) in enumerate(rows):
        at = base + dt.timedelta(minutes=minute)
        if field == "status":
            data.append(("I-1", author, at, i, 0, field, None, frm, None, to))
        else:
            data.append(("I-1", author, at, i, 0, field, frm, None, to, None))
    return spark.createDataFrame(data, schema)


def test_full_timeline_case(spark):
    # Created 08:00; the interval ends 2019-10-03.
    rows = [
        (9 * 60, "u1", "assignee", None, "u2"),
        (10 * 60, "u2", "status", "In Backlog", "Development"),
        (14 * 60, "u2", "status", "Development", "Code review"),
        (14 * 60 + 2, "u2", "assignee", "u2", "u3"),
        (16 * 60, "u3", "assignee", "u3", None),
        (18 * 60, "u1", "status", "Code review", "Done"),
    ]
    changes = _changes(spark, rows)
    issues = spark.createDataFrame([("I-1", dt.datetime(2019, 10, 1, 8))], "key string, created timestamp_ntz")
    built = timeline.issue_timelines(changes, issues, dt.datetime(2019, 10, 3))
    got = [(r.status, r.assignee, r.date_from.hour, r.seconds) for r in built.orderBy("segment_no").collect()]
    assert got == [
        ("BACKLOG", None, 8, 3600),
        ("In Backlog", "u2", 9, 3600),
        ("Development", "u2", 10, 14400),
        ("Code review", "u3", 14, 7200),
        ("Code review", None, 16, 7200),
        ("Done", None, 18, 108000),
    ]


def test_merge_gap_rule(spark):
    # Gaps of 359 s, 360 s and one day plus one minute between a status and an assignee change.
    def merged(gap_seconds):
        rows = [(0, "a", "status", "X", "Y")]
        df = _changes(spark, rows)
        extra = spark.createDataFrame(
            [("I-1", "a", dt.datetime(2019, 10, 1) + dt.timedelta(seconds=gap_seconds), 1, 0, "assignee", None,
              None, "b", None)],
            df.schema,
        )
        return merge_handoffs(df.unionByName(extra)).count() == 1

    assert merged(359)
    assert not merged(360)
    assert merged(86460)


def test_greedy_pairs(spark):
    four = [(0, "a", "status", "A", "B"), (1, "a", "assignee", None, "x"), (2, "a", "status", "B", "C"),
            (3, "a", "assignee", "x", "y")]
    assert merge_handoffs(_changes(spark, four)).count() == 2
    assert merge_handoffs(_changes(spark, four[:3])).count() == 2
    other_author = [(0, "a", "status", "A", "B"), (1, "b", "assignee", None, "x")]
    assert merge_handoffs(_changes(spark, other_author)).count() == 2
    same_field = [(0, "a", "status", "A", "B"), (1, "a", "status", "B", "C")]
    assert merge_handoffs(_changes(spark, same_field)).count() == 2


def test_days_held(spark):
    # A segment from Monday 09:00 to 17:00 on Monday, Tuesday or Wednesday.
    monday = dt.datetime(2019, 10, 7, 9)
    segs = [
        ("K1", 1, "S", "dev", monday, monday.replace(hour=17), 1),
        ("K2", 1, "S", "dev", monday, monday.replace(day=8, hour=17), 1),
        ("K3", 1, "S", "dev", monday, monday.replace(day=9, hour=17), 1),
        ("K4", 1, "S", "dev", monday, None, 1),
    ]
    df = spark.createDataFrame(
        segs,
        "key string, segment_no int, status string, assignee string, date_from timestamp_ntz, "
        "date_to timestamp_ntz, seconds bigint",
    )
    iv = Interval(dt.datetime(2019, 10, 1), dt.datetime(2020, 1, 1))
    days = {(r.key, r.day.day) for r in timeline.assigned_per_day(df, iv).collect()}
    assert days == {("K2", 8), ("K3", 7), ("K3", 8), ("K3", 9)}


def test_timeline_reports_match_sql(spark, sf001):
    from tracklens.plans import developers, reports, statistics

    cases = [
        (reports.segment_groups, timeline_sql.MAP_STATUSES_SQL),
        (reports.development_segments, timeline_sql.FILTER_STATUS_GROUP_SQL),
        (developers.dev_metrics, timeline_sql.DEVELOPER_METRICS_SQL),
        (developers.status_grid, timeline_sql.DEVELOPER_STATUS_GRID_SQL),
        (developers.average_developer, timeline_sql.AVERAGE_DEVELOPER_SQL),
        (timelines.quarter_assigned_per_day, timeline_sql.ASSIGNED_PER_DAY_SQL),
        (timelines.quarter_days_assigned, timeline_sql.DAYS_ASSIGNED_SQL),
        (timelines.quarter_daily_load, timeline_sql.DAILY_LOAD_SQL),
        (reports.quarter_ticket_status_metrics, timeline_sql.TICKET_STATUS_METRICS_SQL),
        (developers.grouped_grid, timeline_sql.MERGE_STATUS_GROUPS_SQL),
        (developers.developer_quarter_report, timeline_sql.DEVELOPER_QUARTER_REPORT_SQL),
        (developers.ranked_statuses, timeline_sql.STATUS_RANKING_SQL),
        (developers.compare_two_developers, timeline_sql.COMPARE_DEVELOPERS_SQL),
        (developers.quarter_comparison, timeline_sql.PERIOD_COMPARISON_SQL),
        (statistics.segment_hours_histogram, timeline_sql.HISTOGRAM_WIDTH_SQL),
        (statistics.segment_days_histogram, timeline_sql.HISTOGRAM_BINS_SQL),
        (statistics.describe_segment_days, timeline_sql.DESCRIBE_DURATIONS_SQL),
    ]
    failures = []
    for job, sql in cases:
        try:
            assert_same_rows(job(spark, sf001), sql, sf001)
        except AssertionError as err:
            failures.append(f"{job.__name__}: {err}")
    assert not failures, "\n".join(failures)


def test_quarantine_lists_exactly_the_dropped_issues(spark, sf001):
    from tracklens.sources.tracker import Tracker

    t = Tracker(spark, sf001)
    events = timeline.events_before(t.workflow_changes, t.issues, timelines.IV_TO)
    early = timelines.timeline_quarantine(spark, sf001)
    rows = early.collect()
    assert rows and all(r.event_at < r.created and r.seconds_early > 0 for r in rows)
    quarantined = {r.key for r in rows}
    kept = {r.key for r in t.timelines(timelines.IV_TO).select("key").distinct().collect()}
    with_events = {r.issue_key for r in events.select("issue_key").distinct().collect()}
    assert quarantined.isdisjoint(kept)
    assert with_events - kept == quarantined
    kept_all = {r.key for r in t.timelines(timelines.IV_TO, on_early_change="keep").select("key").distinct().collect()}
    assert kept_all - kept == quarantined


def test_quarantine_matches_sql(spark, sf001):
    n = assert_same_rows(timelines.timeline_quarantine(spark, sf001), timeline_sql.TIMELINE_QUARANTINE_SQL, sf001)
    assert n > 0
