"""Developer reports: time per developer and status, the developer grid and the average developer.

The developer list is bounded by the account table and the status list by the
status vocabulary, so the every-developer-by-every-status grid is built by
exploding the (small) status list per developer rather than by joining two
data-sized tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklens.functions.joins import bounded_broadcast
from tracklens.functions.times import Interval
from tracklens.operators.taxonomy import developer_ids, filter_status_group, map_statuses
from tracklens.operators.tickets import duration_band, duration_stats
from tracklens.operators.timeline import closed_within, started_within

GRID_METRICS = ["unique_issues", "issues", "reassignments", "avg_days", "max_days", "min_days"]


def developer_metrics(timelines: DataFrame, issues: DataFrame, iv: Interval, taxonomy: DataFrame | None = None,
                      status_group: str | None = "dev", statuses: list[str] | None = None,
                      priorities: list[str] | None = None, issue_types: list[str] | None = None,
                      break_by: tuple[str, ...] = (), max_duration: float = 30) -> DataFrame:
    """Per assignee (and optional ``break_by`` columns): issues and time in the chosen statuses.

    Segments must have an assignee, start in ``iv`` and end before its end or
    still be open (open segments count with their seconds).  Then the duration
    band: more than 2 hours and at most ``min(30, max_duration)`` days on average.
    """
    segs = timelines.join(issues.select("key", "issue_type", "priority"), "key")
    segs = started_within(segs.where(F.col("assignee").isNotNull()), iv)
    if statuses is not None or status_group is not None:
        segs = filter_status_group(segs, taxonomy, status_group, statuses)
    if priorities is not None:
        segs = segs.where(F.col("priority").isin(priorities))
    if issue_types is not None:
        segs = segs.where(F.col("issue_type").isin(issue_types))
    dims = ["assignee", *break_by]
    out = segs.groupBy(*dims).agg(
        F.count_distinct("key").alias("unique_issues"),
        F.count(F.lit(1)).alias("issues"),
        *duration_stats(),
    )
    out = out.withColumn("degree_of_cycling", F.col("issues") / F.col("unique_issues") - 1).where(
        duration_band(max_duration)
    )
    cols = [*dims, "unique_issues", "issues", "degree_of_cycling", "avg_days", "max_days", "min_days", "avg_hours",
            "max_hours", "min_hours"]
    out = out.select(*cols)
    if "status" in break_by and taxonomy is not None:
        out = map_statuses(out, taxonomy)
    return out


def _with_every_status(rows: DataFrame, statuses: DataFrame) -> DataFrame:
    """Each row once per status; the vocabulary travels as one row holding an array."""
    listed = statuses.agg(F.collect_set("status").alias("_statuses"))
    return rows.join(F.broadcast(listed)).select(*rows.columns, F.explode("_statuses").alias("status"))


def _grid_aggregates(segs: DataFrame) -> DataFrame:
    days = F.col("seconds") / 86400.0
    return segs.groupBy(F.col("assignee").alias("developer"), "status").agg(
        F.count_distinct("key").alias("unique_issues"),
        F.count(F.lit(1)).alias("issues"),
        F.avg(days).alias("avg_days"),
        F.max(days).alias("max_days"),
        F.min(days).alias("min_days"),
    ).withColumn("reassignments", F.col("issues") - F.col("unique_issues"))


def developer_status_grid(timelines: DataFrame, accounts: DataFrame, iv: Interval,
                          statuses: DataFrame) -> DataFrame:
    """Every developer against every status over closed segments in ``iv``; null metrics where idle."""
    devs = developer_ids(accounts).select(F.col("user_key").alias("developer")).distinct()
    segs = closed_within(timelines, iv).join(
        devs.withColumnRenamed("developer", "assignee"), "assignee", "left_semi"
    )
    agg = _grid_aggregates(segs)
    return _with_every_status(devs, statuses).join(agg, ["developer", "status"], "left").select("developer", "status", *GRID_METRICS)


def merge_status_groups(grid: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Grid rows under their status group (inner match on status), metrics unchanged."""
    groups = bounded_broadcast(taxonomy.select("status", "status_group").dropDuplicates(["status"]))
    return grid.join(groups, "status").select("status_group", "developer", "status", *[
        c for c in grid.columns if c not in ("developer", "status")
    ])


def average_developer(grid: DataFrame, include_nans: bool = False, by: str = "status",
                      metrics: list[str] | None = None) -> DataFrame:
    """Per status (or group): unweighted mean of each metric across developers, and activity counts.

    Null metrics are skipped (or count as 0 with ``include_nans``); a null mean
    becomes 0.  ``active`` counts developers with a value, ``idle`` the others.
    """
    metrics = metrics or GRID_METRICS

    def mean(c: str) -> Column:
        value = F.coalesce(F.col(c), F.lit(0)) if include_nans else F.col(c)
        return F.coalesce(F.avg(value.cast("double")), F.lit(0.0)).alias(c)

    active = F.count("unique_issues")
    return grid.groupBy(by).agg(
        *[mean(c) for c in metrics],
        active.alias("active"),
        (F.count(F.lit(1)) - active).alias("idle"),
        F.count(F.lit(1)).alias("developers"),
    )


def developer_vs_cohort(metrics: DataFrame, metric: str = "avg_days", who: str = "assignee") -> DataFrame:
    """Each developer's value beside the cohort's size, mean, minimum and maximum."""
    cohort = metrics.agg(
        F.count(F.lit(1)).alias("cohort_size"),
        F.avg(metric).alias("cohort_mean"),
        F.min(metric).alias("cohort_min"),
        F.max(metric).alias("cohort_max"),
    )
    return metrics.select(who, F.col(metric).alias("value")).join(F.broadcast(cohort))


def busiest_developers(grid: DataFrame, n: int = 2) -> list[str]:
    """Developers with the most segments over all statuses, ties by key."""
    totals = grid.groupBy("developer").agg(F.coalesce(F.sum("issues"), F.lit(0)).alias("_segments"))
    top = totals.orderBy(F.col("_segments").desc(), F.col("developer").asc()).limit(n).collect()
    return [r["developer"] for r in top]


def compare_developers(grid: DataFrame, average: DataFrame, chosen: str, other: str | None) -> DataFrame:
    """Avg days per status of two developers and the average developer, where ``chosen`` worked (> 0)."""
    pair = grid.where(F.col("developer").isin([d for d in (chosen, other) if d is not None]))
    per_status = pair.groupBy("status").agg(
        F.max(F.when(F.col("developer") == chosen, F.col("avg_days"))).alias("chosen_days"),
        F.max(F.when(F.col("developer") == F.lit(other), F.col("avg_days"))).alias("other_days"),
    )
    joined = per_status.join(average.select("status", F.col("avg_days").alias("average_days")), "status", "left")
    return joined.fillna(0.0, ["chosen_days", "other_days", "average_days"]).where(F.col("chosen_days") > 0).select(
        "status", "chosen_days", "other_days", "average_days"
    )


def period_comparison(timelines: DataFrame, accounts: DataFrame, periods: list[Interval],
                      statuses: DataFrame, developer: str | None = None) -> DataFrame:
    """Status by period matrix of average days: the average developer's, or one developer's.

    Segments are tagged with their period through a join to the (small)
    period table, so all periods come from one scan.
    """
    spark = timelines.sparkSession
    table = spark.createDataFrame(
        [(p.start.date(), p.start, p.end) for p in periods], "period_start date, _ps timestamp_ntz, _pe timestamp_ntz"
    )
    devs = developer_ids(accounts).select(F.col("user_key").alias("assignee")).distinct()
    segs = timelines.where(F.col("date_to").isNotNull()).join(devs, "assignee", "left_semi")
    if developer is not None:
        segs = segs.where(F.col("assignee") == developer)
    tagged = segs.join(
        F.broadcast(table), (F.col("date_from") >= F.col("_ps")) & (F.col("date_to") < F.col("_pe"))
    )
    per_dev = tagged.groupBy("period_start", "assignee", "status").agg(F.avg(F.col("seconds") / 86400.0).alias("d"))
    per_status = per_dev.groupBy("period_start", "status").agg(F.avg("d").alias("avg_days"))
    return _with_every_status(table.select("period_start"), statuses).join(per_status, ["period_start", "status"], "left").select(
        "status", "period_start", F.coalesce("avg_days", F.lit(0.0)).alias("avg_days")
    )


def status_ranking(profile: DataFrame, statuses: list[str] | None = None,
                   bounds: tuple[float, float] | None = (0.0, 20.0)) -> DataFrame:
    """Statuses ordered by average days, limited to a list or an open range; rank from 1.

    The profile has one row per status, so ranking it in one window is bounded.
    """
    rows = profile.select("status", "avg_days")
    if statuses is not None:
        rows = rows.where(F.col("status").isin(statuses))
    if bounds is not None:
        rows = rows.where((F.col("avg_days") > bounds[0]) & (F.col("avg_days") < bounds[1]))
    w = Window.orderBy(F.col("avg_days").asc(), F.col("status").asc())
    return rows.withColumn("rank", F.row_number().over(w).cast("int"))


def anonymous_grid(grid: DataFrame) -> DataFrame:
    """The grid without developer identities, with a file-name slug per status."""
    slug = F.replace(F.lower(F.col("status")), F.lit(" "), F.lit("-"))
    return grid.select("status", slug.alias("slug"), *GRID_METRICS)


def export_anonymous(grid: DataFrame, path: str) -> None:
    """Write one CSV file with a header per status slug (folder ``slug=<slug>``) into the new folder ``path``, no developer column."""
    anon = anonymous_grid(grid)
    (anon.repartition("slug").write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).partitionBy("slug").csv(path))


def group_report(merged: DataFrame, developers: DataFrame) -> DataFrame:
    """Per status group: means over non-null grid rows, active developers and all developers."""
    n_devs = developers.agg(F.count_distinct("user_key").alias("developers"))
    out = merged.groupBy("status_group").agg(
        *[F.coalesce(F.avg(F.col(c).cast("double")), F.lit(0.0)).alias(c)
          for c in ("unique_issues", "issues", "reassignments", "avg_days")],
        F.count_distinct(F.when(F.col("unique_issues").isNotNull(), F.col("developer"))).alias("active"),
    )
    return out.join(F.broadcast(n_devs))
