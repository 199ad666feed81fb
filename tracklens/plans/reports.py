"""Report jobs over one export folder: catalogues, change-log analytics and ticket reports.

Defaults: the last quarter of 2019, timelines ending 2020-01-01, the
half-year from 2019-07-01 for the weekly planning report, and reports dated
2020-01-04 (the data cut-off).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.functions.times import Interval
from tracklens.operators import activity, taxonomy, tickets, timeline
from tracklens.session import job_dir, materialize
from tracklens.sources.tables import store
from tracklens.sources.tracker import Tracker

IV_TO = dt.datetime(2020, 1, 1)
QUARTER = Interval(dt.datetime(2019, 10, 1), IV_TO)
HALF_YEAR = Interval(dt.datetime(2019, 7, 1), IV_TO)
AS_OF = dt.datetime(2020, 1, 4)


# --------------------------------------------------------------------------- catalogues


def priorities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct priority names (null included when present)."""
    return taxonomy.distinct_values(Tracker(spark, tables_dir).issues, "priority")


def issue_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct issue type names (null included when present)."""
    return taxonomy.distinct_values(Tracker(spark, tables_dir).issues, "issue_type")


def developers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of active accounts that count as developers."""
    return taxonomy.developer_ids(Tracker(spark, tables_dir).accounts)


def segment_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every timeline segment with its status group (null when unmapped)."""
    t = Tracker(spark, tables_dir)
    return taxonomy.map_statuses(t.timelines(IV_TO), t.taxonomy).select("key", "segment_no", "status", "status_group")


def development_segments(spark: SparkSession, tables_dir: str, group: str = "dev") -> DataFrame:
    """Timeline segments whose status belongs to one status group."""
    t = Tracker(spark, tables_dir)
    return taxonomy.filter_status_group(t.timelines(IV_TO), t.taxonomy, group)


def inverted_taxonomy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per status group, its sorted statuses."""
    return taxonomy.invert_mapping(Tracker(spark, tables_dir).taxonomy)


# --------------------------------------------------------------------------- change-log analytics


def top_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent status transitions of the quarter."""
    t = Tracker(spark, tables_dir)
    return activity.transition_frequency(t.change_rows(QUARTER, ("status",)), None, QUARTER)


def weekly_transition_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status transitions per week, issue type and transition over the second half of 2019."""
    t = Tracker(spark, tables_dir)
    return activity.weekly_transitions(t.change_rows(HALF_YEAR, ("status",)), t.issues, HALF_YEAR)


def top_weekly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly counts of the quarter's five busiest transitions, plus all transitions."""
    t = Tracker(spark, tables_dir)
    return activity.top_weekly_series(activity.status_transitions(t.change_rows(QUARTER, ("status",)), QUARTER), k=5)


def weekly_type_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly status changes of the quarter's five busiest issue types, plus all types."""
    t = Tracker(spark, tables_dir)
    moves = activity.status_transitions(t.change_rows(QUARTER, ("status",)), QUARTER)
    types = t.issues.select(F.col("key").alias("issue_key"), "issue_type")
    return activity.top_weekly_series(moves.join(types, "issue_key"), k=5, dim="issue_type")


def active_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of issues with any change in the quarter."""
    return activity.active_ticket_keys(Tracker(spark, tables_dir).touches(QUARTER), QUARTER)


def active_issue_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, type, priority, status and creation time of issues changed in the quarter."""
    t = Tracker(spark, tables_dir)
    return activity.active_tickets(t.issues, t.touches(QUARTER), QUARTER)


def issue_work_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per issue: reporter, creation time and ordered hand-off events before 2020."""
    t = Tracker(spark, tables_dir)
    return activity.work_activity(t.workflow_changes, t.issues, IV_TO)


def author_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author, the ordered list of their changes in the quarter."""
    return activity.authored_activity(Tracker(spark, tables_dir).changes, QUARTER)


def author_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of the quarter with a known author, one row each, so that a busy account is no single row."""
    rows = activity.authored_changes(Tracker(spark, tables_dir).change_rows(QUARTER), QUARTER)
    return rows.select("author", "changed_at", "issue_key", "history_id", "item_pos", "field", "from_string", "to_string")


def author_field_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes per (author, field) in the quarter."""
    return activity.activity_matrix(Tracker(spark, tables_dir).touches(QUARTER), QUARTER)


def field_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per field, the distribution of per-author change counts in the quarter."""
    return activity.activity_profile(activity.activity_matrix(Tracker(spark, tables_dir).touches(QUARTER), QUARTER))


# --------------------------------------------------------------------------- ticket reports


def resolved_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issue counts by type, priority and resolved (resolution or terminal status)."""
    return tickets.ticket_counts(Tracker(spark, tables_dir).issues)


def quarter_unresolved_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unresolved issues created in the quarter, with their age at its end."""
    return tickets.unresolved_age(Tracker(spark, tables_dir).issues, QUARTER)


def quarter_ticket_status_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (issue, status) time for issues changed and resolved in the quarter, within the 10-day band."""
    t = Tracker(spark, tables_dir)
    return tickets.ticket_status_metrics(t.timelines(IV_TO), t.issues, t.touches(QUARTER), QUARTER, t.taxonomy)


def quarter_tickets_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket metrics split by status, one stored folder per status, empty statuses included."""
    t = Tracker(spark, tables_dir)
    built = materialize(t.timelines(IV_TO))
    metrics = tickets.ticket_status_metrics(built, t.issues, t.touches(QUARTER), QUARTER, t.taxonomy)
    split = tickets.tickets_by_status(metrics, timeline.distinct_statuses(built))
    return store(split, f"{job_dir(spark, 'tickets_by_status')}/tickets", ["status"])


def project_resolved_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per resolved PRJ issue of the main types: hashed key, activity and time to resolve."""
    t = Tracker(spark, tables_dir)
    return tickets.resolved_overview(t.issues, t.touches(), t.comments)


def project_unresolved_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per open PRJ issue of the main types: hashed key, activity and age at the cut-off."""
    t = Tracker(spark, tables_dir)
    return tickets.unresolved_overview(t.issues, t.touches(), t.comments, AS_OF)


def project_resolution_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved PRJ issues per priority, status and resolution: count and average time to resolve."""
    return tickets.resolution_summary(Tracker(spark, tables_dir).issues, AS_OF)


def project_resolved_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PRJ issue counts by priority and whether a resolution date exists."""
    return tickets.resolved_breakdown(Tracker(spark, tables_dir).issues)


def project_story_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PRJ issues with a story-point estimate, rounded to an integer."""
    return tickets.story_points(Tracker(spark, tables_dir).issues)


def project_overdue_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per priority: open PRJ issues more than a day past due at the cut-off."""
    return tickets.overdue_summary(Tracker(spark, tables_dir).issues, AS_OF.date())


def type_priority_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issue counts over type and priority with per-type and overall totals."""
    return tickets.category_counts(Tracker(spark, tables_dir).issues.select("issue_type", "priority"))

