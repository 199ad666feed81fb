"""Distribution jobs: histograms, summaries and fitted curves of durations.

Segment durations come from the quarter's closed timeline segments (the same
segments the time-in-status report counts); ticket hours come from the
training rows of the duration model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.functions.times import Interval
from tracklens.operators import developers, stats, tickets, timeline
from tracklens.session import materialize
from tracklens.sources.tracker import Tracker

IV_TO = dt.datetime(2020, 1, 1)
QUARTER = Interval(dt.datetime(2019, 10, 1), IV_TO)


def _segment_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    segs = timeline.closed_within(Tracker(spark, tables_dir).timelines(IV_TO), QUARTER)
    return segs.select(
        "status", (F.col("seconds") / 3600.0).alias("hours"), (F.col("seconds") / 86400.0).alias("days")
    )


def segment_hours_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-hour bins of the quarter's segment hours per status."""
    return stats.histogram_width(_segment_values(spark, tables_dir), "hours", 5.0, by=("status",))


def segment_days_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty equal bins of the quarter's segment days per status, with mean and count."""
    return stats.histogram_bins(_segment_values(spark, tables_dir), "days", 30, by=("status",))


def ticket_days_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adaptive histogram of per-ticket average days per status (capped at 30)."""
    t = Tracker(spark, tables_dir)
    metrics = tickets.ticket_status_metrics(t.timelines(IV_TO), t.issues, t.touches(QUARTER), QUARTER, t.taxonomy)
    return stats.histogram_adaptive(metrics.select("status", "avg_days"), "avg_days", by=("status",))


def describe_segment_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of segment days per status."""
    return stats.describe(materialize(_segment_values(spark, tables_dir)), "days", by=("status",))


def approx_segment_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of segment days per status."""
    return stats.approx_quantiles(_segment_values(spark, tables_dir), "days", by=("status",))


def segment_days_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean segment days per status with a 95 % Student t interval."""
    return stats.mean_confidence_interval(_segment_values(spark, tables_dir), "days", by=("status",))


def _dev_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tracker(spark, tables_dir)
    return developers.developer_metrics(t.timelines(IV_TO), t.issues, QUARTER, t.taxonomy)


def developer_gap_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted developer average days with gaps, running gap and the doubling measure."""
    return stats.gap_curve(_dev_metrics(spark, tables_dir), "avg_days", "assignee")


def developer_lognormal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lognormal fit to developers' average days above 0.5, with each one's share below and above."""
    return stats.lognormal_percentile(_dev_metrics(spark, tables_dir), "avg_days", "assignee")


def ticket_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One development-hours value per ticket of the duration model's training rows."""
    from tracklens.plans.modelling import ticket_training_rows

    return ticket_training_rows(spark, tables_dir).select("key", "hours").dropDuplicates(["key"])


def ticket_pareto_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pareto scale and shape of per-ticket development hours."""
    return stats.pareto_fit(ticket_hours(spark, tables_dir), "hours")


def ticket_exponential_qq(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted ticket hours against exponential quantiles, with the line fit and correlation."""
    return stats.exponential_qq(ticket_hours(spark, tables_dir), "hours", "key")


def ticket_density_overlay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 100-bin histogram of ticket hours beside the fitted Pareto density."""
    values = ticket_hours(spark, tables_dir)
    fit = stats.pareto_fit(values, "hours").first()
    known = fit["shape"] is not None and fit["scale"] is not None
    return stats.density_overlay(values, "hours", stats.pareto_density(fit["shape"], fit["scale"]) if known else None)
