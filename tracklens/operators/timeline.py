"""Issue timelines: gap-free (status, assignee) segments, and reports over them.

Each merged hand-off event closes a segment that began at the previous event,
or at the issue's creation:

============== ============================== ==================================
event changes  segment status                 segment assignee
============== ============================== ==================================
both           the event's from_status        the event's from_assignee
status only    the event's from_status        last to_assignee so far, else null
assignee only  last to_status, else BACKLOG   the event's from_assignee
(open tail)    last to_status, else BACKLOG   last to_assignee so far
============== ============================== ==================================

The carried values are taken with ``last(..., ignorenulls)`` over a struct, so
an unassignment (a null ``to_assignee``) is carried as null rather than letting
the previous assignee leak through.  The open tail has a null end; its
``seconds`` run to the timeline's end ``iv_to``.

All windows are partitioned by issue key, after the join to issues on the same
key, so the join, the merge and the fold share one shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklens.functions.times import Interval, ntz, seconds_between
from tracklens.operators.handoffs import merge_handoffs

TIMELINE_COLUMNS = ["key", "segment_no", "status", "assignee", "date_from", "date_to", "seconds"]


def events_before(changes: DataFrame, issues: DataFrame, iv_to: dt.datetime, max_minutes: int = 5) -> DataFrame:
    """Merged hand-off events of ``issues`` dated before ``iv_to``, with the issue's ``created``.

    ``changes`` are unique status/assignee change rows (``workflow_changes``).
    """
    before = changes.where(F.col("changed_at") < ntz(iv_to))
    joined = before.join(issues.select(F.col("key").alias("issue_key"), "created"), "issue_key")
    return merge_handoffs(joined, max_minutes=max_minutes, keep=["created"])


def fold_timelines(events: DataFrame, iv_to: dt.datetime, on_early_change: str = "drop") -> DataFrame:
    """Fold ordered events (with ``created``) into timeline segments.

    ``on_early_change`` decides what happens to an issue with an event dated
    before its creation: ``"drop"`` quarantines the whole issue, ``"error"``
    fails the job, ``"keep"`` keeps it as it is.
    """
    w = Window.partitionBy("issue_key").orderBy("event_no")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("issue_key")

    last_status = F.last(F.when(F.col("has_status"), F.struct(F.col("to_status").alias("v"))), True).over(before)
    last_assignee = F.last(F.when(F.col("has_assignee"), F.struct(F.col("to_assignee").alias("v"))), True).over(
        before
    )
    ev = events.withColumns(
        {
            "_carried_status": F.when(last_status.isNotNull(), last_status["v"]).otherwise(F.lit("BACKLOG")),
            "_carried_assignee": last_assignee["v"],
            "_date_from": F.coalesce(F.lag("event_at").over(w), F.col("created")),
            "_is_last": F.lead("event_no").over(w).isNull(),
            "_early": F.max(F.col("event_at") < F.col("created")).over(whole),
        }
    )
    if on_early_change == "drop":
        ev = ev.where(~F.coalesce(F.col("_early"), F.lit(False)))
    elif on_early_change == "error":
        failure = F.raise_error(F.concat(F.lit("change before creation in "), F.col("issue_key")))
        ev = ev.where(F.when(F.col("_early"), failure).isNull())

    closing = F.struct(
        F.col("event_no").alias("segment_no"),
        F.when(F.col("has_status"), F.col("from_status")).otherwise(F.col("_carried_status")).alias("status"),
        F.when(F.col("has_assignee"), F.col("from_assignee")).otherwise(F.col("_carried_assignee")).alias("assignee"),
        F.col("_date_from").alias("date_from"),
        F.col("event_at").alias("date_to"),
        seconds_between(F.col("_date_from"), F.col("event_at")).alias("seconds"),
    )
    tail = F.struct(
        (F.col("event_no") + 1).alias("segment_no"),
        F.when(F.col("has_status"), F.col("to_status")).otherwise(F.col("_carried_status")).alias("status"),
        F.when(F.col("has_assignee"), F.col("to_assignee")).otherwise(F.col("_carried_assignee")).alias("assignee"),
        F.col("event_at").alias("date_from"),
        F.lit(None).cast("timestamp_ntz").alias("date_to"),
        seconds_between(F.col("event_at"), ntz(iv_to)).alias("seconds"),
    )
    segs = F.when(F.col("_is_last"), F.array(closing, tail)).otherwise(F.array(closing))
    return ev.select(F.col("issue_key").alias("key"), F.explode(segs).alias("s")).select(
        "key",
        F.col("s.segment_no").cast("int").alias("segment_no"),
        "s.status",
        "s.assignee",
        "s.date_from",
        "s.date_to",
        F.col("s.seconds").cast("bigint").alias("seconds"),
    )


def issue_timelines(
    changes: DataFrame,
    issues: DataFrame,
    iv_to: dt.datetime,
    keys: DataFrame | None = None,
    max_minutes: int = 5,
    on_early_change: str = "drop",
) -> DataFrame:
    """Timelines of ``issues`` from their status and assignee changes before ``iv_to``.

    ``keys`` optionally restricts the build to the issues it lists (column ``key``).
    """
    if keys is not None:
        issues = issues.join(keys.select("key").distinct(), "key", "left_semi")
    events = events_before(changes, issues, iv_to, max_minutes)
    return fold_timelines(events, iv_to, on_early_change)


def early_events(events: DataFrame) -> DataFrame:
    """Merged events dated before their issue's creation: the reason an issue is quarantined.

    ``events`` are the output of ``events_before`` (they carry ``created``).
    One row per offending event, with how many seconds it precedes creation,
    so the export can be corrected; ``fold_timelines`` drops every issue that
    has at least one such row.  A plain filter: no window, no extra shuffle.
    """
    return events.where(F.col("event_at") < F.col("created")).select(
        F.col("issue_key").alias("key"),
        "created",
        "event_no",
        "event_at",
        seconds_between(F.col("event_at"), F.col("created")).cast("bigint").alias("seconds_early"),
        "author",
        "from_status",
        "to_status",
        "from_assignee",
        "to_assignee",
    )


# --------------------------------------------------------------------------- segment filters


def closed_within(timelines: DataFrame, iv: Interval) -> DataFrame:
    """Closed segments that start at or after ``iv.start`` and end before ``iv.end``."""
    return timelines.where(
        F.col("date_to").isNotNull() & (F.col("date_from") >= iv.start_col) & (F.col("date_to") < iv.end_col)
    )


def started_within(timelines: DataFrame, iv: Interval) -> DataFrame:
    """Segments starting at or after ``iv.start`` that end before ``iv.end`` or are still open."""
    return timelines.where(
        (F.col("date_from") >= iv.start_col) & (F.col("date_to").isNull() | (F.col("date_to") < iv.end_col))
    )


def _durations(prefix: str = "") -> list:
    days = F.col("seconds") / 86400.0
    return [
        F.avg(days).alias(f"{prefix}avg_days"),
        F.max(days).alias(f"{prefix}max_days"),
        F.min(days).alias(f"{prefix}min_days"),
    ]


def _hours() -> list:
    hours = F.col("seconds") / 3600.0
    return [F.avg(hours).alias("avg_hours"), F.max(hours).alias("max_hours"), F.min(hours).alias("min_hours")]


# --------------------------------------------------------------------------- reports


def time_in_status(timelines: DataFrame, iv: Interval) -> DataFrame:
    """Per status: distinct issues, segments, reassignments and day statistics of closed segments in ``iv``."""
    return (
        closed_within(timelines, iv)
        .groupBy("status")
        .agg(F.count_distinct("key").alias("unique_issues"), F.count(F.lit(1)).alias("segments"), *_durations())
        .select(
            "status",
            "unique_issues",
            "segments",
            (F.col("segments") - F.col("unique_issues")).alias("reassignments"),
            "avg_days",
            "max_days",
            "min_days",
        )
    )


def time_breakdown(timelines: DataFrame, iv: Interval, by: tuple[str, ...] = ("key", "assignee", "status")) -> DataFrame:
    """Segment counts and durations in days and hours per ``by`` group, segments as in ``time_in_status``."""
    return (
        closed_within(timelines, iv)
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("segments"), *_durations(), *_hours())
    )


def distinct_statuses(timelines: DataFrame) -> DataFrame:
    """The distinct non-null statuses that occur in the timelines."""
    return timelines.select("status").where(F.col("status").isNotNull()).distinct()


def assigned_per_day(
    timelines: DataFrame, iv: Interval, developer: str | None = None, include_open: bool = False
) -> DataFrame:
    """Distinct (assignee, day, key) triples: which issues each developer held on each day.

    Days run from ``iv.start`` to ``iv.end`` inclusive.  A segment covers a day
    if it contains that day's midnight (ends included), or if it starts that day
    and ends at least two calendar dates later.  Open segments count only with
    ``include_open`` (then they run to ``iv.end``).
    """
    segs = timelines.where(F.col("assignee").isNotNull())
    if developer is not None:
        segs = segs.where(F.col("assignee") == developer)
    if include_open:
        segs = segs.withColumn("date_to", F.coalesce(F.col("date_to"), iv.end_col))
    else:
        segs = segs.where(F.col("date_to").isNotNull())
    from_day = F.to_date("date_from")
    to_day = F.to_date("date_to")
    at_midnight = F.col("date_from") == F.to_timestamp_ntz(from_day)
    first = F.when(at_midnight | (F.datediff(to_day, from_day) > 1), from_day).otherwise(F.date_add(from_day, 1))
    first = F.greatest(first, F.lit(iv.first_day))
    last = F.least(to_day, F.lit(iv.last_day))
    spans = segs.select("assignee", "key", first.alias("_first"), last.alias("_last")).where(
        F.col("_first") <= F.col("_last")
    )
    return spans.select("assignee", F.explode(F.sequence("_first", "_last")).alias("day"), "key").distinct()


def days_assigned(per_day: DataFrame, issues: DataFrame) -> DataFrame:
    """Days each developer held each issue, with the issue's priority, type and current status."""
    days = per_day.groupBy("assignee", "key").agg(F.count(F.lit(1)).alias("days"))
    return days.join(issues.select("key", "priority", "issue_type", "status"), "key").select(
        "assignee", "key", "days", "priority", "issue_type", "status"
    )


def daily_load(per_day: DataFrame) -> DataFrame:
    """Number of distinct issues each developer held on each day."""
    return per_day.groupBy("assignee", "day").agg(F.count_distinct("key").alias("issues"))
