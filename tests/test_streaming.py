"""Streams: arrivals in several files and any order, late repeats and restarts equal the batch jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tracklens.operators.timeline import issue_timelines
from tracklens.sources.dumps import normalise_changes, workflow_changes
from tracklens.sources.tracker import Tracker
from tracklens.streaming import timelines
from tracklens.streaming.changes import STREAM_COLUMNS, change_stream, read_change_table, run_change_ingest

IV_TO = dt.datetime(2020, 1, 1)


def _rows(df):
    return sorted(tuple(r) for r in df.select(*STREAM_COLUMNS).collect())


def test_stream_equals_batch_across_restarts(spark, sf0001):
    raw = spark.read.parquet(os.path.join(sf0001, "change_events.parquet"))
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="stream-")
    target, ckpt = f"{work}/changes", f"{work}/ckpt"
    # Split the table into arrivals; the last arrival repeats a slice of earlier histories (late repeats).
    parts = raw.randomSplit([0.4, 0.3, 0.3], seed=7)
    late = raw.orderBy("history_id").limit(200)
    for i, part in enumerate(parts[:2]):
        part.write.parquet(f"{landing}/part{i}")
    run_change_ingest(spark, f"{landing}/*", target, ckpt)
    run_change_ingest(spark, f"{landing}/*", target, ckpt)  # restart with nothing new
    parts[2].write.parquet(f"{landing}/part2")
    late.write.parquet(f"{landing}/part3")
    run_change_ingest(spark, f"{landing}/*", target, ckpt, max_files=1)
    got = read_change_table(spark, target)
    want = normalise_changes(raw, with_seq=False).select(*STREAM_COLUMNS)
    assert _rows(got) == _rows(want)
    assert got.groupBy("history_id", "item_pos").count().where(F.col("count") > 1).count() == 0


def _segments(df):
    return sorted(map(tuple, df.collect()), key=lambda row: row[:2])


@pytest.mark.parametrize("merge_every", [2, 20])
def test_streamed_timelines_equal_the_build_after_every_batch(spark, sf0001, merge_every):
    tracker = Tracker(spark, sf0001)
    raw, issues = tracker.raw("change_events"), tracker.issues.select("key", "created")
    landing, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    # The newest changes arrive first; the last file only repeats histories of the first.
    middle = raw.where("created >= '2019-11'"), raw.where("created < '2019-11' and crc32(history_id) % 2 = 0"), raw.where("created < '2019-11' and crc32(history_id) % 2 = 1")
    arrived = None
    for number, part in enumerate([*middle, raw.where("created >= '2019-12'")]):
        part.coalesce(1).write.parquet(f"{landing}/part{number}")
        arrived = part if arrived is None else arrived.unionByName(part)
        timelines.follow_timelines(change_stream(spark, f"{landing}/*"), issues, f"{work}/table", f"{work}/progress", IV_TO, merge_every)
        want = issue_timelines(workflow_changes(arrived), issues, IV_TO)
        got = timelines.streamed_timelines(spark, f"{work}/table")
        assert got.columns == want.columns and _segments(got) == _segments(want)


def test_histories_are_remembered_without_python(spark, tmp_path, capsys):
    timelines.known_histories(change_stream(spark, str(tmp_path))).explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan and "Python" not in plan


def _moves(spark, rows):
    """Made-up histories of one status change each."""
    data = [(key, key, number, ("ann",), f"{day}T10:00:00.000+0000", [("rank", None, None, None, None), ("status", None, "Open", None, to)], "2020-01-02 00:00:00")
            for number, key, day, to in rows]
    return spark.createDataFrame(data, "issue_id string, issue_key string, history_id string, author struct<key string>, created string, "
                                       "items array<struct<field string, `from` string, fromString string, `to` string, toString string>>, api_date_accessed string")


def test_late_change_removes_an_issue_and_a_repeated_batch_changes_nothing(spark):
    landing, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    issues = spark.createDataFrame([("A", dt.datetime(2019, 5, 1)), ("B", dt.datetime(2019, 5, 1))], "key string, created timestamp_ntz")

    def follow():
        timelines.follow_timelines(change_stream(spark, f"{landing}/*"), issues, f"{work}/table", f"{work}/progress", IV_TO)
        return [(r.key, r.segment_no, r.status) for r in timelines.streamed_timelines(spark, f"{work}/table").orderBy("key", "segment_no").collect()]

    both = [("A", 1, "Open"), ("A", 2, "Done"), ("B", 1, "Open"), ("B", 2, "Busy")]
    _moves(spark, [("2", "A", "2019-06-01", "Done"), ("3", "B", "2019-06-01", "Busy")]).write.parquet(f"{landing}/one")
    assert follow() == both == follow()
    early = _moves(spark, [("1", "A", "2019-04-01", "Busy")])  # dated before the issue's creation
    early.write.parquet(f"{landing}/two")
    assert follow() == both[2:]
    timelines.store_batch(early.select(F.to_json(F.struct("*")).alias("history")), 0, issues, f"{work}/table", IV_TO, 20)
    assert follow() == both[2:]
