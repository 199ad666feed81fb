"""Change-log analytics: transitions, active issues and per-author activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklens.functions.times import Interval, report_week
from tracklens.operators.timeline import events_before


def transition_label(from_col: str = "from_string", to_col: str = "to_string") -> Column:
    """``from -> to``; null when either side is null."""
    return F.concat(F.col(from_col), F.lit(" -> "), F.col(to_col))


def status_transitions(changes: DataFrame, iv: Interval) -> DataFrame:
    """Status change rows in ``iv`` with their label, calendar year and report week."""
    return changes.where((F.col("field") == "status") & iv.contains("changed_at")).select(
        "issue_key",
        "changed_at",
        transition_label().alias("transition"),
        F.year("changed_at").alias("year"),
        report_week("changed_at").alias("week"),
    )


def transition_frequency(
    changes: DataFrame,
    issues: DataFrame | None,
    iv: Interval,
    limit: int = 10,
    order: str = "DESC",
    by_status: bool = True,
    by_week: bool = False,
    by_issue_type: bool = False,
    by_issue_priority: bool = False,
) -> DataFrame:
    """Counts of status changes in ``iv`` by any mix of (year, week), type, priority and transition.

    With no dimension at all the result is one total.  Issues are joined only
    when type or priority is asked for.  The limit applies only when
    ``0 < limit < 100``; an order other than ASC or DESC means DESC.  Rows are
    ranked by the count, then the dimensions, then the transition (nulls last);
    with ``by_week`` the dimensions come first, so the limit keeps the first weeks.
    """
    rows = status_transitions(changes, iv)
    dims: list[str] = []
    if by_week:
        dims += ["year", "week"]
    if by_issue_type or by_issue_priority:
        attrs = issues.select(F.col("key").alias("issue_key"), "issue_type", "priority")
        rows = rows.join(attrs, "issue_key")
        if by_issue_type:
            dims.append("issue_type")
        if by_issue_priority:
            dims.append("priority")
    if by_status:
        dims.append("transition")
    counted = rows.groupBy(*dims).agg(F.count(F.lit(1)).alias("total_transitions"))
    if not (0 < limit < 100):
        return counted
    direction = "ASC" if str(order).upper() == "ASC" else "DESC"
    count_order = F.col("total_transitions").asc() if direction == "ASC" else F.col("total_transitions").desc()
    lead_dims = [F.col(d).asc_nulls_last() for d in dims if d != "transition"]
    tail = [F.col("transition").asc_nulls_last()] if by_status else []
    order_by = [*lead_dims, count_order] if by_week else [count_order, *lead_dims]
    return counted.orderBy(*order_by, *tail).limit(limit)


def weekly_transitions(changes: DataFrame, issues: DataFrame, iv: Interval) -> DataFrame:
    """Status transitions per (year, week, issue type, transition) in ``iv``; no limit."""
    return transition_frequency(changes, issues, iv, limit=0, by_week=True, by_issue_type=True)


def top_weekly_series(weekly: DataFrame, k: int = 5, include: list[str] | None = None,
                      exclude: list[str] | None = None, dim: str = "transition") -> DataFrame:
    """Weekly counts of the ``k`` values of ``dim`` with the largest totals, plus an ``ALL`` series.

    ``weekly`` has one row per status change with ``year``, ``week`` and the
    column ``dim``: its ``transition`` (``status_transitions``), or an attribute
    of its issue.  The top ``k`` are joined back by broadcast.
    """
    rows = weekly
    if include:
        rows = rows.where(F.col(dim).isin(include))
    if exclude:
        rows = rows.where(~F.col(dim).isin(exclude))
    per_week = rows.groupBy(dim, "year", "week").agg(F.count(F.lit(1)).alias("transitions"))
    totals = per_week.groupBy(dim).agg(F.sum("transitions").alias("series_total"))
    top = (
        totals.where(F.col(dim).isNotNull())
        .orderBy(F.col("series_total").desc(), F.col(dim).asc())
        .limit(k)
    )
    chosen = per_week.join(F.broadcast(top), dim).select(
        F.col(dim).alias("series"), "year", "week", "transitions", "series_total"
    )
    everything = weekly.groupBy("year", "week").agg(F.count(F.lit(1)).alias("transitions"))
    grand = weekly.agg(F.count(F.lit(1)).alias("series_total"))
    all_series = everything.crossJoin(grand).select(
        F.lit("ALL").alias("series"), "year", "week", "transitions", "series_total"
    )
    return chosen.unionByName(all_series)


def active_ticket_keys(changes: DataFrame, iv: Interval) -> DataFrame:
    """Distinct keys of issues with a change to any field in ``iv``."""
    return changes.where(iv.contains("changed_at")).select("issue_key").distinct()


def active_tickets(issues: DataFrame, changes: DataFrame, iv: Interval,
                   cols: tuple[str, ...] = ("key", "issue_type", "priority", "status", "created")) -> DataFrame:
    """Chosen columns of the issues changed in ``iv``."""
    keys = active_ticket_keys(changes, iv).withColumnRenamed("issue_key", "key")
    return issues.join(keys, "key", "left_semi").select(*cols)


def work_activity(workflow: DataFrame, issues: DataFrame, iv_to: dt.datetime,
                  keys: DataFrame | None = None, max_minutes: int = 5) -> DataFrame:
    """Per issue: reporter, creation time and its ordered hand-off events before ``iv_to``.

    ``keys`` optionally restricts the issues (column ``key``); none means all.
    """
    if keys is not None:
        issues = issues.join(keys.select("key").distinct(), "key", "left_semi")
    events = events_before(workflow, issues, iv_to, max_minutes)
    per_issue = events.groupBy("issue_key").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    "event_no", "event_at", "author", "from_status", "to_status", "from_assignee", "to_assignee"
                )
            )
        ).alias("_events")
    )
    shaped = F.transform(
        "_events",
        lambda e: F.struct(
            e["event_at"].alias("event_at"),
            e["author"].alias("author"),
            e["from_status"].alias("from_status"),
            e["to_status"].alias("to_status"),
            e["from_assignee"].alias("from_assignee"),
            e["to_assignee"].alias("to_assignee"),
        ),
    )
    return per_issue.join(issues.select(F.col("key").alias("issue_key"), "reporter", "created"), "issue_key").select(
        F.col("issue_key").alias("key"), "reporter", "created", shaped.alias("events")
    )


def authored_changes(changes: DataFrame, iv: Interval) -> DataFrame:
    """Change rows in ``iv`` with a known author."""
    return changes.where(iv.contains("changed_at") & F.col("author").isNotNull())


def authored_activity(changes: DataFrame, iv: Interval) -> DataFrame:
    """Per author, the ordered list of every change they made in ``iv`` (comments not included).

    The list is ordered by time, then sequence, then issue key.
    """
    rows = authored_changes(changes, iv)
    grouped = rows.groupBy("author").agg(
        F.sort_array(F.collect_list(F.struct("changed_at", "seq", "issue_key", "field", "from_string", "to_string")))
        .alias("_changes")
    )
    changes_col = F.transform(
        "_changes",
        lambda c: F.struct(
            c["issue_key"].alias("issue_key"),
            c["changed_at"].alias("changed_at"),
            c["field"].alias("field"),
            c["from_string"].alias("from_string"),
            c["to_string"].alias("to_string"),
        ),
    )
    return grouped.select("author", F.size("_changes").cast("bigint").alias("n_changes"), changes_col.alias("changes"))


def activity_matrix(changes: DataFrame, iv: Interval, users: DataFrame | None = None) -> DataFrame:
    """Changes per (author, field) in ``iv``, long form; absent pairs have no row.

    ``users`` optionally restricts authors to the listed ``user_key`` values.
    """
    rows = authored_changes(changes, iv)
    if users is not None:
        rows = rows.join(users.select(F.col("user_key").alias("author")).distinct(), "author", "left_semi")
    return rows.groupBy("author", "field").agg(F.count(F.lit(1)).alias("changes"))


def activity_matrix_wide(matrix: DataFrame) -> DataFrame:
    """The matrix with one column per field (sorted), null where an author made no such change."""
    return matrix.groupBy("author").pivot("field").agg(F.first("changes"))


def activity_profile(matrix: DataFrame) -> DataFrame:
    """Per field, the distribution of change counts over all active authors, absent cells counted as 0.

    The zeros are never materialised: with ``A`` authors and ``k`` non-zero
    counts for a field, the sorted sample is ``A - k`` zeros followed by the
    sorted counts.  Each field's list of non-zero counts is bounded by the
    number of accounts.  Quartiles interpolate linearly at ``(A - 1) * p``.
    """
    authors = matrix.select("author").distinct().agg(F.count(F.lit(1)).alias("_a"))
    per_field = matrix.groupBy("field").agg(
        F.sort_array(F.collect_list(F.col("changes").cast("double"))).alias("_v"),
        F.sum(F.col("changes").cast("double")).alias("_s"),
        F.sum(F.col("changes").cast("double") * F.col("changes")).alias("_ss"),
    )
    df = per_field.crossJoin(F.broadcast(authors))
    a = F.col("_a").cast("double")
    zeros = F.col("_a") - F.size("_v")

    def at(j: Column) -> Column:
        return F.when(j < zeros, F.lit(0.0)).otherwise(F.element_at("_v", (j - zeros + 1).cast("int")))

    def quantile(p: float) -> Column:
        h = (F.col("_a") - 1) * p
        lo = F.floor(h).cast("int")
        hi = F.ceil(h).cast("int")
        return at(lo) + (h - lo) * (at(hi) - at(lo))

    mean = F.col("_s") / a
    var = F.when(F.col("_a") > 1, (F.col("_ss") - a * mean * mean) / (a - 1))
    return df.select(
        "field",
        F.col("_a").cast("bigint").alias("authors"),
        mean.alias("mean"),
        F.sqrt(F.greatest(var, F.lit(0.0))).alias("std"),
        F.when(zeros > 0, F.lit(0.0)).otherwise(F.element_at("_v", 1)).alias("min"),
        quantile(0.25).alias("q25"),
        quantile(0.5).alias("median"),
        quantile(0.75).alias("q75"),
        F.element_at("_v", -1).alias("max"),
    )

