"""Sinks that must read back unchanged, change-table invariants, and plan checks on the core path."""

from __future__ import annotations

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from tracklens.functions.times import Interval
from tracklens.plans import modelling
from tracklens.plans.modelling import read_csv, write_csv
from tracklens.sources import dumps
from tracklens.sources.tracker import Tracker


def _multiset(df):
    return sorted(repr(r.asDict(recursive=True)) for r in df.collect())


def test_json_dump_keeps_awkward_text(spark):
    # Made-up change entries: Unicode, tabs, new lines, quotes, nulls inside items and an empty item list.
    rows = [
        ("1", "PRJ-1", "10", ("u1",), "2019-10-01T09:30:00.000+0200",
         [("description", None, "čas\tdu\n\"x\"", None, "naïve — 東京")], "2020-01-04 10:00:00"),
        ("2", "PRJ-2", "11", None, "2019-10-02T09:30:00.000-0500", [], "2020-01-04 10:00:01"),
        ("3", "PRJ-3", "12", ("u2",), "2019-10-03T09:30:00.000+0000", None, "2020-01-04 10:00:02"),
    ]
    df = spark.createDataFrame(rows, dumps.CHANGE_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="json-"), "dump")
    dumps.write_json_dump(df, path)
    back = dumps.read_dump(spark, path, dumps.CHANGE_SCHEMA, fmt="json")
    assert _multiset(back) == _multiset(df)


def test_feature_csv_round_trip(spark, sf001):
    rows = modelling.ticket_training_rows(spark, sf001).select(
        "key", "issue_type", "priority", "component", "label", "hours", "days")
    back = modelling.feature_csv_round_trip(spark, sf001, os.path.join(tempfile.mkdtemp(prefix="csv-"), "rows"))
    assert _multiset(back) == _multiset(rows)


def test_csv_keeps_empty_text_apart_from_null(spark):
    # Made-up rows with commas, quotes, new lines, empty text and nulls.
    df = spark.createDataFrame(
        [("K-1", "a, b", "say \"hi\"", 1.5), ("K-2", "", None, None), ("K-3", "two\nlines", "", 2.0)],
        "key string, component string, label string, hours double",
    )
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "rows")
    write_csv(df, path)
    assert _multiset(read_csv(spark, path, df.schema)) == _multiset(df)


def test_change_sequence_is_dense_per_issue(spark, sf001):
    changes = Tracker(spark, sf001).changes
    stats = changes.groupBy("issue_key").agg(F.count(F.lit(1)).alias("n"), F.max("seq").alias("m"),
                                             F.count_distinct("seq").alias("d"))
    assert stats.where((F.col("n") != F.col("m")) | (F.col("n") != F.col("d"))).count() == 0


def test_core_path_plan_has_no_python_and_only_partitioned_windows(spark, sf001):
    built = Tracker(spark, sf001).timelines(datetime.datetime(2020, 1, 1))
    plan = built._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    for line in windows:
        assert "], [issue_key" in line, line


def test_interval_filter_and_needed_fields_reach_the_scan(spark, sf001):
    iv = Interval.of("2019-10-01", "2020-01-01")
    t = Tracker(spark, sf001)
    keep = ["history_id", "item_pos", "issue_key", "author", "changed_at", "field", "from_string", "to_string"]
    want = t.changes.where(iv.contains("changed_at")).select(*keep)
    assert _multiset(t.change_rows(iv).select(*keep)) == _multiset(want)
    assert _multiset(t.touches(iv).select(*keep[:6])) == _multiset(want.select(*keep[:6]))
    plan = t.touches(iv).groupBy("author", "field").count()._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(created,2019-09-30)" in plan and "LessThan(created,2020-01-03)" in plan
    assert "toString:string" not in plan


def test_changes_near_the_interval_end_are_found_whatever_their_offset(spark):
    # Made-up change entries: the same instant written with offsets to both sides of the date line.
    times = ["2019-10-01T13:59:00.000+1400", "2019-09-30T12:00:00.000-1200", "2020-01-01T13:59:59.000+1400",
             "2019-12-31T12:00:00.000-1200"]
    rows = [(str(i), "PRJ-1", str(i), None, at, [("status", "1", "Open", "2", "Done")], "2020-01-04 10:00:00")
            for i, at in enumerate(times)]
    raw = spark.createDataFrame(rows, "issue_id string, issue_key string, history_id string, author struct<key:string>, "
                                "created string, items array<struct<field:string,from:string,fromString:string,"
                                "to:string,toString:string>>, api_date_accessed string")
    got = dumps.change_rows(raw, Interval.of("2019-10-01", "2020-01-01"))
    assert sorted(r.history_id for r in got.collect()) == ["1", "2"]
