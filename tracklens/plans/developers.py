"""Developer report jobs: metrics per developer, the developer-by-status grid and what is derived from it.

Defaults: timelines ending 2020-01-01, the last quarter of 2019, the ``dev``
status group and a 30-day duration cap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tracklens.functions.times import Interval, quarters
from tracklens.operators import developers, taxonomy, timeline
from tracklens.session import fresh_dir, job_dir, materialize
from tracklens.sources.tables import store
from tracklens.sources.tracker import Tracker

IV_TO = dt.datetime(2020, 1, 1)
QUARTER = Interval(dt.datetime(2019, 10, 1), IV_TO)


def dev_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per developer: issues and time in development statuses in the quarter, within the duration band."""
    t = Tracker(spark, tables_dir)
    return developers.developer_metrics(t.timelines(IV_TO), t.issues, QUARTER, t.taxonomy)


def _grid(t: Tracker, iv: Interval = QUARTER) -> DataFrame:
    built = materialize(t.timelines(IV_TO))
    statuses = timeline.distinct_statuses(built)
    return developers.developer_status_grid(built, t.accounts, iv, statuses)


def status_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every developer against every status in the quarter; null metrics where there was no work."""
    return _grid(Tracker(spark, tables_dir))


def grouped_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid rows stacked under their status group."""
    t = Tracker(spark, tables_dir)
    return developers.merge_status_groups(_grid(t), t.taxonomy).select(
        "status_group", "developer", "status", "unique_issues", "issues", "reassignments", "avg_days"
    )


def average_developer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per status, the unweighted average developer and counts of active and idle developers."""
    return developers.average_developer(_grid(Tracker(spark, tables_dir)))


def developer_vs_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each developer's average development days beside the cohort's size, mean, minimum and maximum."""
    return developers.developer_vs_cohort(dev_metrics(spark, tables_dir))


def compare_two_developers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Avg days per status of the two busiest developers beside the average developer."""
    grid = _grid(Tracker(spark, tables_dir))
    busiest = developers.busiest_developers(grid, 2)
    chosen, other = (busiest + [None, None])[:2]
    return developers.compare_developers(grid, developers.average_developer(grid), chosen, other)


def quarter_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status by quarter-of-2019 matrix of the average developer's average days."""
    t = Tracker(spark, tables_dir)
    built = materialize(t.timelines(IV_TO))
    statuses = timeline.distinct_statuses(built)
    return developers.period_comparison(built, t.accounts, quarters(2019), statuses)


def ranked_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statuses by the average developer's days, within (0, 20)."""
    return developers.status_ranking(average_developer(spark, tables_dir))


def export_anonymous_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the grid without developer keys as one CSV per status, and read the files back."""
    from pyspark.sql import types as T

    path = fresh_dir(spark, "anonymous_grid")
    developers.export_anonymous(_grid(Tracker(spark, tables_dir)), path)
    schema = T.StructType([
        T.StructField("status", T.StringType()),
        T.StructField("unique_issues", T.LongType()),
        T.StructField("issues", T.LongType()),
        T.StructField("reassignments", T.LongType()),
        T.StructField("avg_days", T.DoubleType()),
        T.StructField("max_days", T.DoubleType()),
        T.StructField("min_days", T.DoubleType()),
        T.StructField("slug", T.StringType()),
    ])
    back = spark.read.schema(schema).option("header", True).option("escape", '"').csv(path)
    return back.select("status", "slug", *developers.GRID_METRICS)


def developer_quarter_report(spark: SparkSession, tables_dir: str, iv: Interval = QUARTER) -> DataFrame:
    """Quarterly job: stored timelines, then the average developer per status group as a stored table."""
    t = Tracker(spark, tables_dir)
    base = job_dir(spark, "developer_quarter_report")
    stored = store(t.timelines(iv.end), f"{base}/timelines")
    statuses = timeline.distinct_statuses(stored)
    grid = developers.developer_status_grid(stored, t.accounts, iv, statuses)
    merged = developers.merge_status_groups(grid, t.taxonomy)
    report = developers.group_report(merged, taxonomy.developer_ids(t.accounts))
    return store(report, f"{base}/report")
