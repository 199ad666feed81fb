"""Training rows, their encodings and per-issue activity on small hand-worked tables; all rows are made up."""

from __future__ import annotations

import datetime as dt

from tracklens.operators import activity, developers, features, stats, tickets
from tracklens.sources import dumps

CODING, REVIEW = features.DEV_STATUSES[:2]
HOUR = 3600
TICKET = ("key string, issue_type string, priority string, component string, label string, n_components int, "
          "n_labels int, comments int, links int, cycling double, hours double, days double")
DEVELOPER = ("key string, developer string, issue_type string, priority string, label string, comments int, "
             "changes int, n_labels int, cycling double, days double")
RULES = "value string, canonical string, omit boolean, kind string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _issues(spark, rows):
    return spark.createDataFrame(rows, "key string, issue_type string, priority string, components array<string>, "
                                 "labels array<string>, resolved_at timestamp_ntz")


def _segments(spark, rows):
    return spark.createDataFrame(rows, "key string, status string, assignee string, seconds long")


def test_ticket_rows_need_a_resolution_and_a_duration_within_bounds(spark):
    done = dt.datetime(2019, 11, 1)
    issues = _issues(spark, [
        ("K1", "Bug", "Major", ["api", "ui"], ["x"], done), ("open", "Bug", None, ["api"], ["x"], None),
        ("short", "Bug", None, ["api"], ["x"], done), ("long", "Bug", None, ["api"], ["x"], done),
        ("bare", "Epic", None, ["api"], [], done),
    ])
    spent = _segments(spark, [
        ("K1", CODING, "a", 3 * HOUR), ("K1", REVIEW, "b", 6 * HOUR), ("K1", CODING, None, 9 * HOUR // 2),
        ("K1", "no such status", "a", 900 * HOUR), ("open", CODING, "a", 5 * HOUR), ("short", CODING, "a", HOUR),
        ("long", CODING, "a", 240 * HOUR), ("bare", CODING, "a", 5 * HOUR),
    ])
    comments = spark.createDataFrame([("K1", "c1"), ("K1", "c1"), ("K1", "c2")], "issue_key string, comment_id string")
    links = spark.createDataFrame([("K1",)], "key_from string")
    got = _rows(features.ticket_features(issues, spent, comments, links))
    assert got == [("K1", "Bug", "Major", c, "x", 2, 1, 2, 1, 0.5, 5.0, 0.0) for c in ("api", "ui")]
    empty = features.ticket_features(issues, spent, comments, links, keep_empty=True).where("key = 'bare'")
    assert _rows(empty) == [("bare", "Epic", None, "api", None, 1, 0, 0, 0, 0.0, 5.0, 0.0)]


def test_developer_rows_count_the_developers_own_work(spark):
    issues = _issues(spark, [("K1", "Bug", "Major", [], ["x", "y"], None)])
    spent = _segments(spark, [("K1", CODING, "ann", 20 * HOUR), ("K1", REVIEW, "ann", 16 * HOUR),
                              ("K1", CODING, "left", 50 * HOUR), ("K1", CODING, None, 50 * HOUR)])
    accounts = spark.createDataFrame([("ann", True), ("left", False)], "user_key string, active boolean")
    comments = spark.createDataFrame([("K1", "ann", "c1"), ("K1", "left", "c2")],
                                     "issue_key string, author string, comment_id string")
    changes = spark.createDataFrame([("K1", "ann")] * 3 + [("K1", "left")], "issue_key string, author string")
    got = _rows(features.developer_features(issues, spent, accounts, comments, changes))
    assert got == [("K1", "ann", "Bug", "Major", label, 1, 3, 2, 0.0, 2.0) for label in ("x", "y")]


def test_encoded_ticket_keeps_an_indicator_only_if_all_its_rows_have_it(spark):
    def row(key, component, label, comments):
        return (key, "Bug", "Major", component, label, 2, 1, comments, 0, 0.0, 5.0, 1.0)

    rows = spark.createDataFrame([row("K1", "api", "X", 4), row("K1", "api", "junk", 4), row("K2", "api", "x", 1),
                                  row("K2", "ui", "x", 1)], TICKET)
    rules = spark.createDataFrame([("X", "x", False, "label"), ("junk", None, True, "label")], RULES)

    def tail(collapse):
        encoded = features.encode_tickets(rows, rules, min_entries=2, collapse=collapse)
        return _rows(encoded.select("key", "type_code", "priority_code", "comments", "labels_on", "components_on"))

    assert tail("min") == [("K1", 0, 2, 4.0, ["x"], ["api"]), ("K2", 0, 2, 1.0, ["x"], [])]
    assert tail("max") == [("K1", 0, 2, 4.0, ["x"], ["api"]), ("K2", 0, 2, 1.0, ["x"], ["api"])]


def test_encoded_developers_are_the_frequent_ones(spark):
    rows = spark.createDataFrame([
        ("K1", "bob", "Epic", "Major", "x", 1, 2, 1, 0.0, 1.0), ("K2", "bob", "Bug", None, "x", 3, 4, 1, 0.5, 2.0),
        ("K3", "ann", "Task", "Minor", "x", 1, 1, 1, 0.0, 1.0),
    ], DEVELOPER)
    got = _rows(features.encode_developers(rows, spark.createDataFrame([], RULES), min_entries=3, min_rows=1))
    assert got == [("K1", 0, 1, 0, 1.0, 2.0, 1.0, 0.0, 1.0, ["x"]), ("K2", 0, 0, None, 3.0, 4.0, 1.0, 0.5, 2.0, ["x"])]


def test_work_activity_lists_an_issues_events_in_order(spark):
    def change(n, at, field, old, new):
        return ("1", "K1", str(n), ("ann",), at, [(field, old, old, new, new)], "2020-01-04 10:00:00")

    raw = spark.createDataFrame([
        change(2, "2019-12-02T15:00:00.000+0200", "assignee", None, "bob"),
        change(1, "2019-12-01T12:00:00.000+0200", "status", "Open", "Done"),
        change(3, "2019-12-03T12:00:00.000+0200", "labels", "x", "y"),
        change(4, "2020-01-01T02:00:00.000+0200", "status", "Done", "Open"),
    ], "issue_id string, issue_key string, history_id string, author struct<key:string>, created string, "
       "items array<struct<field:string,from:string,fromString:string,to:string,toString:string>>, api_date_accessed string")
    created = dt.datetime(2019, 11, 1)
    issues = spark.createDataFrame([("K1", "eve", created), ("K2", "eve", created)],
                                   "key string, reporter string, created timestamp_ntz")
    got = activity.work_activity(dumps.workflow_changes(raw), issues, dt.datetime(2020, 1, 1)).collect()
    assert [(r.key, r.reporter, r.created, [tuple(e) for e in r.events]) for r in got] == [("K1", "eve", created, [
        (dt.datetime(2019, 12, 1, 10), "ann", "Open", "Done", None, None),
        (dt.datetime(2019, 12, 2, 13), "ann", None, None, None, "bob"),
    ])]


def test_every_status_appears_beside_its_tickets(spark):
    metrics = spark.createDataFrame([("Open", "K1", 1.5, 2)], "status string, key string, avg_days double, transitions long")
    statuses = spark.createDataFrame([("Open",), ("Done",), ("Done",)], "status string")
    assert _rows(tickets.tickets_by_status(metrics, statuses)) == [("Done", None, None, None), ("Open", "K1", 1.5, 2)]


def test_adaptive_bins_follow_the_capped_range(spark):
    df = spark.createDataFrame([(0.5,), (2.2,), (3.9,), (40.0,)], "v double")
    got = stats.histogram_adaptive(df, "v", max_bins=5).orderBy("bin").collect()
    assert [(r.bin, r.rows, r.bins) for r in got] == [(1, 1, 5), (2, 1, 5), (4, 1, 5), (5, 1, 5)]
    assert abs(got[0].lower - 0.5) < 1e-9 and abs(got[-1].upper - 5.0) < 1e-9


def test_developer_beside_the_cohort(spark):
    df = spark.createDataFrame([("ann", 1.0), ("bob", 4.0)], "assignee string, avg_days double")
    got = _rows(developers.developer_vs_cohort(df))
    assert [r[0] for r in got] == ["ann", "bob"] and all(set(r[1:]) >= {2, 2.5, 1.0, 4.0} for r in got)
