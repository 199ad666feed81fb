"""Ticket reports: counts, ages, resolution times and per-status ticket metrics.

"Resolved" means three different things in these reports, so each has its own
predicate: a resolution or a terminal status (``resolved_or_terminal``), a
resolution date (``has_resolution_date``), or a resolution (``has_resolution``).
The project-wide reports work in a *scope*: a key prefix and a list of issue
types.  Those reports read times as local clock readings (offset ignored),
unlike the rest, which use UTC.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklens.functions.times import Interval, day_boundaries, hour_boundaries, ntz
from tracklens.operators.activity import active_ticket_keys
from tracklens.operators.taxonomy import map_statuses

# Statuses that end an issue's workflow.
TERMINAL_STATUSES = ("Done", "Cancelled", "Released", "Reverted")
# Statuses that take an issue off the overdue list (Reverted stays on it).
CLOSED_FOR_DUE_DATES = ("Released", "Done", "Cancelled")


@dataclass(frozen=True)
class Scope:
    """Issues of one project (key prefix) and a set of issue types."""

    key_prefix: str = "PRJ-"
    issue_types: tuple[str, ...] = field(default=("Story", "Bug", "Task", "Sub-task"))

    def predicate(self) -> Column:
        return F.col("key").startswith(self.key_prefix) & F.col("issue_type").isin(list(self.issue_types))


def resolved_or_terminal(terminal: tuple[str, ...] = TERMINAL_STATUSES) -> Column:
    return F.col("resolution").isNotNull() | F.col("status").isin(list(terminal))


def ticket_counts(issues: DataFrame, breakdowns: tuple[str, ...] = ("issue_type", "priority", "resolved"),
                  terminal: tuple[str, ...] = TERMINAL_STATUSES) -> DataFrame:
    """Issue counts by the breakdown columns; ``resolved`` is Yes for a resolution or a terminal status."""
    flagged = issues.withColumn(
        "resolved", F.when(F.coalesce(resolved_or_terminal(terminal), F.lit(False)), "Yes").otherwise("No")
    )
    return flagged.groupBy(*breakdowns).agg(F.count(F.lit(1)).alias("count"))


def unresolved_age(issues: DataFrame, iv: Interval, all_unresolved_until: bool = False,
                   breakdowns: tuple[str, ...] = ("issue_type", "priority"),
                   terminal: tuple[str, ...] = TERMINAL_STATUSES) -> DataFrame:
    """Unresolved issues created in ``iv`` (or any time before its end), with calendar days to ``iv.end``."""
    unresolved = ~F.coalesce(resolved_or_terminal(terminal), F.lit(False))
    created = (F.col("created") < iv.end_col) if all_unresolved_until else iv.contains("created")
    return issues.where(unresolved & created).select(
        "key", *breakdowns, "created", day_boundaries(F.col("created"), iv.end_col).cast("int").alias("days_unresolved")
    )


def duration_band(max_days: float, cap: float = 30.0) -> Column:
    """Keep aggregated rows with more than 2 hours on average and within the day cap.

    With a cap above one day the average must be at most ``min(cap, max_days)``
    days; otherwise it must be under 10 hours.
    """
    above = F.col("avg_hours") > 2
    if max_days > 1:
        return above & (F.col("avg_days") <= min(cap, max_days))
    return above & (F.col("avg_hours") < 10)


def duration_stats() -> list[Column]:
    days = F.col("seconds") / 86400.0
    hours = F.col("seconds") / 3600.0
    return [
        F.avg(days).alias("avg_days"),
        F.max(days).alias("max_days"),
        F.min(days).alias("min_days"),
        F.avg(hours).alias("avg_hours"),
        F.max(hours).alias("max_hours"),
        F.min(hours).alias("min_hours"),
    ]


def ticket_status_metrics(timelines: DataFrame, issues: DataFrame, changes: DataFrame, iv: Interval,
                          taxonomy: DataFrame, resolved: bool = True, max_days: float = 10) -> DataFrame:
    """Time per (issue, status) for issues changed in ``iv`` (and resolved in it), over their whole history.

    ``states`` is distinct statuses in the group (so 1), ``transitions`` the
    segments, cycling ``transitions / states - 1``; then the duration band.
    """
    chosen = issues.join(active_ticket_keys(changes, iv).withColumnRenamed("issue_key", "key"), "key", "left_semi")
    if resolved:
        chosen = chosen.where(iv.contains("resolved_at"))
    segs = timelines.join(chosen.select("key", "issue_type", "priority"), "key")
    metrics = segs.groupBy("key", "status", "issue_type", "priority").agg(
        F.count_distinct("status").alias("states"),
        F.count(F.lit(1)).alias("transitions"),
        *duration_stats(),
    )
    metrics = metrics.withColumn(
        "degree_of_cycling", F.try_divide(F.col("transitions"), F.col("states")) - 1
    ).where(duration_band(max_days))
    return map_statuses(metrics, taxonomy).select(
        "key", "status", "status_group", "issue_type", "priority", "states", "transitions", "degree_of_cycling",
        "avg_days", "max_days", "min_days", "avg_hours", "max_hours", "min_hours",
    )


def tickets_by_status(metrics: DataFrame, statuses: DataFrame) -> DataFrame:
    """Metrics keyed by status; every status appears, with a null key when it has no metrics."""
    return statuses.select("status").distinct().join(
        metrics.select("status", "key", "avg_days", "transitions"), "status", "left"
    )


def _scoped(issues: DataFrame, scope: Scope) -> DataFrame:
    return issues.where(scope.predicate())


def _activity_counts(changes: DataFrame, comments: DataFrame) -> tuple[DataFrame, DataFrame]:
    per_issue_changes = changes.groupBy(F.col("issue_key").alias("key")).agg(F.count(F.lit(1)).alias("changes"))
    per_issue_comments = comments.groupBy(F.col("issue_key").alias("key")).agg(
        F.count_distinct("comment_id").alias("comments")
    )
    return per_issue_changes, per_issue_comments


def _with_activity(issues: DataFrame, changes: DataFrame, comments: DataFrame, keep_silent: bool) -> DataFrame:
    how = "left" if keep_silent else "inner"
    c1, c2 = _activity_counts(changes, comments)
    joined = issues.join(c1, "key", how).join(c2, "key", how)
    if keep_silent:
        joined = joined.fillna(0, ["changes", "comments"])
    return joined


def resolved_overview(issues: DataFrame, changes: DataFrame, comments: DataFrame, scope: Scope = Scope(),
                      keep_silent: bool = False) -> DataFrame:
    """Per resolved issue in scope: hashed key, attributes, activity counts and time to resolve.

    Issues need a resolution date and, unless ``keep_silent``, at least one
    change and one comment.  Times are local clock readings.
    """
    chosen = _scoped(issues, scope).where(F.col("resolved_local").isNotNull())
    joined = _with_activity(chosen, changes, comments, keep_silent)
    return joined.select(
        F.sha2(F.col("key"), 256).alias("key_hash"),
        "issue_type", "priority", "resolution", "status", "changes", "comments", "watchers",
        F.col("created_local").alias("created"),
        F.col("resolved_local").alias("resolved_at"),
        day_boundaries("created_local", "resolved_local").cast("bigint").alias("days"),
        hour_boundaries("created_local", "resolved_local").cast("bigint").alias("hours"),
    )


def unresolved_overview(issues: DataFrame, changes: DataFrame, comments: DataFrame, as_of: dt.datetime,
                        scope: Scope = Scope(), keep_silent: bool = False) -> DataFrame:
    """Per open issue in scope (no resolution, no resolution date): hashed key, activity and age at ``as_of``."""
    chosen = _scoped(issues, scope).where(F.col("resolution").isNull() & F.col("resolved_local").isNull())
    joined = _with_activity(chosen, changes, comments, keep_silent)
    return joined.select(
        F.sha2(F.col("key"), 256).alias("key_hash"),
        "issue_type", "priority", "status", "changes", "comments", "watchers",
        F.col("created_local").alias("created"),
        day_boundaries(F.col("created_local"), ntz(as_of)).cast("bigint").alias("days_open"),
    )


def resolution_summary(issues: DataFrame, as_of: dt.datetime, scope: Scope = Scope()) -> DataFrame:
    """Issues with a resolution per (priority, status, resolution): count, avg days and hours to resolve.

    A missing resolution date counts as ``as_of``.
    """
    chosen = _scoped(issues, scope).where(F.col("resolution").isNotNull())
    resolved = F.coalesce(F.col("resolved_local"), ntz(as_of))
    return chosen.groupBy("priority", "status", "resolution").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(day_boundaries(F.col("created_local"), resolved)).alias("avg_days"),
        F.avg(hour_boundaries(F.col("created_local"), resolved)).alias("avg_hours"),
    )


def resolved_breakdown(issues: DataFrame, scope: Scope = Scope(), by: str = "priority") -> DataFrame:
    """Counts by ``by`` and whether a resolution date exists (status is not consulted)."""
    flagged = _scoped(issues, scope).withColumn(
        "resolved", F.when(F.col("has_resolution_date"), "Yes").otherwise("No")
    )
    return flagged.groupBy(by, "resolved").agg(F.count(F.lit(1)).alias("count"))


def story_points(issues: DataFrame, key_prefix: str = "PRJ-") -> DataFrame:
    """Issues of a project with a story-point estimate, rounded half away from zero."""
    return issues.where(F.col("key").startswith(key_prefix) & F.col("story_points").isNotNull()).select(
        "key", "created", "issue_type", F.round("story_points", 0).cast("int").alias("points")
    )


def overdue_summary(issues: DataFrame, as_of: dt.date, key_prefix: str = "PRJ-",
                    closed: tuple[str, ...] = CLOSED_FOR_DUE_DATES) -> DataFrame:
    """Per priority: open issues more than one day past due, and their average days overdue."""
    overdue = F.datediff(F.lit(as_of), F.col("due_date"))
    rows = issues.where(
        F.col("key").startswith(key_prefix)
        & F.col("due_date").isNotNull()
        & ~F.col("has_resolution_date")
        & ~F.col("status").isin(list(closed))
    ).withColumn("overdue", overdue)
    return rows.where(F.col("overdue") > 1).groupBy("priority").agg(
        F.count(F.lit(1)).alias("issues_overdue"), F.avg("overdue").alias("avg_days_overdue")
    )


def category_counts(df: DataFrame, x: str = "issue_type", color: str | None = "priority",
                    weight: str | None = None) -> DataFrame:
    """Counts (or summed weights) over one or two categories, with per-``x`` and overall totals.

    ``level`` tells the rows apart: ``cell`` for (x, color), ``type`` for x
    alone, ``all`` for the grand total, so a null category in a cell row is not
    mistaken for a total.
    """
    measure = F.sum(weight).alias("count") if weight else F.count(F.lit(1)).alias("count")
    dims = [x] + ([color] if color else [])
    rolled = df.rollup(*dims).agg(measure, F.grouping_id().alias("_gid"))
    if color:
        level = F.when(F.col("_gid") == 0, "cell").when(F.col("_gid") == 1, "type").otherwise("all")
    else:
        level = F.when(F.col("_gid") == 0, "type").otherwise("all")
    return rolled.select(level.alias("level"), *dims, "count")
