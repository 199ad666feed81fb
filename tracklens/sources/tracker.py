"""One tracker's tables: raw dumps, caller tables and their normalised forms.

``Tracker`` reads the landed tables of one folder once per job and hands out
normalised DataFrames.  Nothing is cached or collected: each property is a lazy
plan, so Catalyst prunes the columns and pushes the filters each report needs
down to the scans.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.functions.times import Interval, local_clock
from tracklens.session import read_table
from tracklens.sources import dumps


class Tracker:
    """Lazy access to the tables of one tracker export folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def raw(self, name: str) -> DataFrame:
        """A landed dump, projected onto its explicit schema."""
        schema = dumps.RAW_SCHEMAS.get(name)
        if schema is None:
            return self.table(name)
        return dumps.read_dump(self.spark, os.path.join(self.tables_dir, f"{name}.parquet"), schema)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def issues(self) -> DataFrame:
        """Latest issue snapshots; also local-clock created and resolved times for project reports."""
        extra = {
            "created_local": local_clock(F.col("fields.created")),
            "resolved_local": local_clock(F.col("fields.resolutiondate")),
            "has_resolution_date": F.col("fields.resolutiondate").isNotNull(),
        }
        return dumps.normalise_issues(self.raw("issues"), extra)

    @cached_property
    def changes(self) -> DataFrame:
        return dumps.normalise_changes(self.raw("change_events"))

    def change_rows(self, iv: Interval | None = None, fields: tuple[str, ...] | None = None) -> DataFrame:
        """Unique change rows with a time in ``iv`` and of the given fields (none: all)."""
        return dumps.change_rows(self.raw("change_events"), iv, fields)

    def touches(self, iv: Interval | None = None) -> DataFrame:
        """Who changed which field of which issue when, without the old and new values."""
        return dumps.change_rows(self.raw("change_events"), iv, texts=False)

    @cached_property
    def workflow_changes(self) -> DataFrame:
        return dumps.workflow_changes(self.raw("change_events"))

    @cached_property
    def comments(self) -> DataFrame:
        return dumps.normalise_comments(self.raw("issue_comments"))

    @cached_property
    def accounts(self) -> DataFrame:
        return dumps.normalise_accounts(self.raw("accounts"))

    @cached_property
    def taxonomy(self) -> DataFrame:
        return self.table("status_taxonomy").select("status", "status_group")

    @cached_property
    def value_rules(self) -> DataFrame:
        return self.table("value_rules").select("value", "canonical", "omit", "kind")

    @cached_property
    def planned(self) -> DataFrame:
        return self.table("planned_tickets")

    def links(self, key_prefix: str = "PRJ-") -> DataFrame:
        return dumps.issue_links(self.raw("issues"), key_prefix)

    def timelines(self, iv_to: dt.datetime, on_early_change: str = "drop") -> DataFrame:
        from tracklens.operators.timeline import issue_timelines

        return issue_timelines(self.workflow_changes, self.issues, iv_to, on_early_change=on_early_change)
