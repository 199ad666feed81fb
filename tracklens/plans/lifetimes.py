"""Jobs on how long issues live and stand still, and on contradictions in their history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tracklens.operators import lifetimes
from tracklens.plans.timelines import IV_TO
from tracklens.sources.tracker import Tracker


def halted_issues(spark: SparkSession, tables_dir: str, iv_to: dt.datetime = IV_TO) -> DataFrame:
    """How unusually long every open issue has been in its status, so that planners can revive or close it."""
    t = Tracker(spark, tables_dir)
    return lifetimes.halted_issues(t.timelines(iv_to), t.issues)


def issue_lifetimes(spark: SparkSession, tables_dir: str, as_of: dt.datetime = IV_TO) -> DataFrame:
    """The share of each type's issues that are still unresolved after a number of days."""
    return lifetimes.issue_lifetimes(Tracker(spark, tables_dir).issues, as_of)


def history_contradictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where an issue's history contradicts itself or the exported issue, a sign of lost entries."""
    t = Tracker(spark, tables_dir)
    return lifetimes.history_contradictions(t.workflow_changes, t.issues)
