"""Timeline jobs and the reports that read timelines directly.

Defaults describe the last quarter of 2019: timelines end at 2020-01-01 and
reports cover ``[2019-10-01, 2020-01-01)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.functions.times import Interval
from tracklens.operators import flow, handoffs, timeline
from tracklens.operators.taxonomy import map_statuses
from tracklens.plans.loading import load_change_table, load_issue_table
from tracklens.session import job_dir
from tracklens.sources.tables import store
from tracklens.sources.tracker import Tracker

IV_TO = dt.datetime(2020, 1, 1)
QUARTER = Interval(dt.datetime(2019, 10, 1), IV_TO)


def hand_off_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every issue's status and assignee changes fused into hand-off events."""
    changes = Tracker(spark, tables_dir).workflow_changes
    return handoffs.merge_handoffs(changes)


def stored_timelines(spark: SparkSession, tables_dir: str, iv_to: dt.datetime = IV_TO) -> DataFrame:
    """Build every issue's timeline up to ``iv_to`` and replace the stored timeline table."""
    built = Tracker(spark, tables_dir).timelines(iv_to)
    return store(built, f"{job_dir(spark, 'timelines')}/timelines")


def timeline_quarantine(spark: SparkSession, tables_dir: str, iv_to: dt.datetime = IV_TO) -> DataFrame:
    """Issues left out of the timelines up to ``iv_to``, one row per change dated before creation."""
    t = Tracker(spark, tables_dir)
    return timeline.early_events(timeline.events_before(t.workflow_changes, t.issues, iv_to))


def quarter_time_in_status(spark: SparkSession, tables_dir: str, iv: Interval = QUARTER) -> DataFrame:
    """Per status: issues, segments, reassignments and day statistics of the quarter's closed segments."""
    return timeline.time_in_status(Tracker(spark, tables_dir).timelines(IV_TO), iv)


def quarter_time_breakdown(spark: SparkSession, tables_dir: str, iv: Interval = QUARTER) -> DataFrame:
    """Segment counts and durations per (issue, assignee, status) in the quarter."""
    return timeline.time_breakdown(Tracker(spark, tables_dir).timelines(IV_TO), iv)


def timeline_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statuses that occur in the timelines."""
    return timeline.distinct_statuses(Tracker(spark, tables_dir).timelines(IV_TO))


def quarter_assigned_per_day(spark: SparkSession, tables_dir: str, iv: Interval = QUARTER) -> DataFrame:
    """Which issues each developer held on each day of the quarter."""
    return timeline.assigned_per_day(Tracker(spark, tables_dir).timelines(IV_TO), iv)


def quarter_days_assigned(spark: SparkSession, tables_dir: str, iv: Interval = QUARTER) -> DataFrame:
    """Days each developer held each issue in the quarter, with the issue's attributes."""
    t = Tracker(spark, tables_dir)
    return timeline.days_assigned(timeline.assigned_per_day(t.timelines(IV_TO), iv), t.issues)


def quarter_daily_load(spark: SparkSession, tables_dir: str, iv: Interval = QUARTER) -> DataFrame:
    """Issues each developer held concurrently on each day of the quarter."""
    return timeline.daily_load(timeline.assigned_per_day(Tracker(spark, tables_dir).timelines(IV_TO), iv))


def status_time_report(spark: SparkSession, tables_dir: str, iv: Interval = QUARTER) -> DataFrame:
    """Quarterly job: raw dumps to stored tables, stored timelines and a stored time-in-status report.

    Each stage reads what the stage before stored, so lineage stays short.
    """
    base = job_dir(spark, "status_time_report")
    issues = load_issue_table(spark, tables_dir)
    changes = load_change_table(spark, tables_dir).where(F.col("field").isin("status", "assignee"))
    changes = changes.withColumn("history_num", F.col("history_id").try_cast("bigint"))
    stored = store(timeline.issue_timelines(changes, issues, iv.end), f"{base}/timelines")
    return store(timeline.time_in_status(stored, iv), f"{base}/time_in_status")


def _grouped_segments(t: Tracker) -> DataFrame:
    return map_statuses(t.timelines(IV_TO), t.taxonomy)


def cumulative_flow_report(spark: SparkSession, tables_dir: str, iv: Interval = QUARTER) -> DataFrame:
    """Issues in each status group at the end of each day of the quarter, and how many entered and left it."""
    t = Tracker(spark, tables_dir)
    return flow.cumulative_flow(_grouped_segments(t), t.taxonomy, iv.start.date(), iv.end.date() - dt.timedelta(days=1))


def workflow_path_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The routes that resolved issues took through the status groups, how many took each, and how long they needed."""
    t = Tracker(spark, tables_dir)
    resolved = t.issues.where("resolved_at is not null").select("key").distinct()
    return flow.workflow_paths(_grouped_segments(t).join(resolved, "key", "left_semi"))
