"""Daily flow and routes through status groups on hand-worked timelines and on the test tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tracklens.operators import flow
from tracklens.plans import timelines

SEGMENTS = "key string, segment_no int, status string, status_group string, date_from timestamp_ntz, date_to timestamp_ntz"


def _day(n, hour=12):
    return dt.datetime(2019, 10, n, hour)


def _timelines(spark):
    # Made-up histories: a plain one, one with moves undone within a day, one that changes at midnight, one in an unknown status.
    rows = [
        ("A", 1, "Open", "backlog", _day(1), _day(3)), ("A", 2, "Coding", "dev", _day(3), _day(3, 15)), ("A", 3, "Fixing", "dev", _day(3, 15), _day(5)),
        ("A", 4, "Done", "closed", _day(5), None),
        ("B", 1, "Open", "backlog", _day(2), _day(3, 9)), ("B", 2, "Coding", "dev", _day(3, 9), _day(3, 10)), ("B", 3, "Open", "backlog", _day(3, 10), None),
        ("C", 1, "Open", "backlog", _day(2), _day(4, 0)), ("C", 2, "Odd", None, _day(4, 0), _day(4, 0)), ("C", 3, "Coding", "dev", _day(4, 0), None),
        ("D", 1, None, None, _day(3), None),
    ]
    return spark.createDataFrame(rows, SEGMENTS)


def test_flow_of_hand_worked_timelines(spark):
    groups = spark.createDataFrame([("backlog",), ("dev",), ("closed",), ("hold",)], "status_group string")
    rows = flow.cumulative_flow(_timelines(spark), groups, dt.date(2019, 10, 3), dt.date(2019, 10, 5)).collect()
    got = {(r.day.day, r.status_group): (r.issues, r.entered, r.left_group) for r in rows}
    assert len(rows) == 15 and {k: v for k, v in got.items() if any(v)} == {
        (3, "backlog"): (2, 0, 1), (3, "dev"): (1, 1, 0), (3, None): (1, 1, 0),
        (4, "backlog"): (1, 0, 1), (4, "dev"): (2, 1, 0), (4, None): (1, 0, 0),
        (5, "backlog"): (1, 0, 0), (5, "dev"): (1, 0, 1), (5, "closed"): (1, 1, 0), (5, None): (1, 0, 0),
    }


def test_flow_adds_up_from_day_to_day(spark, sf0001):
    rows = {(r.day, r.status_group): r for r in timelines.cumulative_flow_report(spark, sf0001).collect()}
    assert len(rows) == 92 * len({g for _, g in rows}) and any(r.entered for r in rows.values())
    for (day, group), r in rows.items():
        before = rows.get((day - dt.timedelta(days=1), group))
        assert before is None or r.issues == before.issues + r.entered - r.left_group
    built = timelines.stored_timelines(spark, sf0001)
    last = built.where((F.col("date_from") < F.lit(dt.datetime(2020, 1, 1))) & F.col("date_to").isNull()).count()
    assert sum(r.issues for (day, _), r in rows.items() if day == dt.date(2019, 12, 31)) == last


def test_routes_of_hand_worked_timelines(spark):
    rows = {tuple(r.path): (r.issues, r.share, r.reworked, r.avg_days, r.max_days) for r in flow.workflow_paths(_timelines(spark)).collect()}
    assert rows == {
        ("backlog", "dev", "closed"): (1, 1 / 3, False, 4.0, 4.0),
        ("backlog", "dev", "backlog"): (1, 1 / 3, True, 22 / 24, 22 / 24),
        ("backlog", "Odd", "dev"): (1, 1 / 3, False, 1.5, 1.5),
    }


def test_route_shares_sum_to_one(spark, sf0001):
    rows = timelines.workflow_path_report(spark, sf0001).collect()
    assert rows and abs(sum(r.share for r in rows) - 1) < 1e-9
    assert all(a != b for r in rows for a, b in zip(r.path, r.path[1:])) and len({tuple(r.path) for r in rows}) == len(rows)
