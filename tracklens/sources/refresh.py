"""Bring a stored change history up to date from landed API pages.

Pages land in any order and may be missing or repeated.  A scrape counts once all
its entries are there; then it replaces whatever the history held of its issue.
Pages of incomplete scrapes wait in a table of their own, so that a page which
lands later can complete them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.functions.times import utc_time
from tracklens.session import materialize
from tracklens.sources import tables

HISTORY = ["issue_id", "history_id", "item_pos", "issue_key", "author", "changed_at", "field", "from_value", "from_string",
           "to_value", "to_string", "source"]
_SCRAPE = ["issue_id", "api_date_accessed"]


@dataclass
class History:
    """The change rows, the latest scrape applied to each issue, and the pages of incomplete scrapes."""

    changes: DataFrame
    applied: DataFrame
    waiting: DataFrame


def complete_scrapes(pages: DataFrame) -> DataFrame:
    """``issue_id, api_date_accessed`` of the scrapes whose distinct entry ids number exactly their largest total."""
    ids = pages.select(*_SCRAPE, "total", F.explode_outer("values.id").alias("id"))
    return ids.groupBy(*_SCRAPE).agg(F.max("total").alias("total"), F.count_distinct("id").alias("entries")).where("entries = total").select(*_SCRAPE)


def scraped_changes(pages: DataFrame) -> DataFrame:
    """Change rows of ``pages``; an entry that stands on several pages of a scrape counts once, the first of them."""
    entries = pages.select(*_SCRAPE, "issue_key", "startAt", F.posexplode("values").alias("at", "entry")).where("entry.id is not null")
    first = entries.groupBy(*_SCRAPE, F.col("entry.id").alias("history_id")).agg(
        F.min_by(F.struct("issue_key", "entry"), F.struct("startAt", "at")).alias("first"))
    return first.select(
        "issue_id", "history_id", F.col("first.issue_key").alias("issue_key"), F.col("first.entry.author.key").alias("author"),
        utc_time(F.col("first.entry.created")).alias("changed_at"), F.posexplode("first.entry.items").alias("item_pos", "item"),
    ).select(
        "issue_id", "history_id", "item_pos", "issue_key", "author", "changed_at", F.col("item.field").alias("field"),
        F.col("item.from").alias("from_value"), F.col("item.fromString").alias("from_string"), F.col("item.to").alias("to_value"),
        F.col("item.toString").alias("to_string"), F.lit("pages").alias("source"))


def apply_pages(history: History, pages: DataFrame) -> History:
    """The history after ``pages`` have landed; issues without a new complete scrape keep their rows."""
    landed = pages.where("kind = 'changelog'").select(*history.waiting.columns)
    landed = landed.unionByName(history.waiting).dropDuplicates([*_SCRAPE, "startAt"])
    complete = materialize(complete_scrapes(landed))
    latest = complete.groupBy("issue_id").agg(F.max("api_date_accessed").alias("api_date_accessed"))
    before = history.applied.withColumnRenamed("api_date_accessed", "before")
    newer = materialize(latest.join(before, "issue_id", "left").where("before is null or api_date_accessed > before").drop("before"))
    fresh = scraped_changes(landed.join(newer, _SCRAPE, "left_semi"))
    return History(
        history.changes.join(newer, "issue_id", "left_anti").select(*HISTORY).unionByName(fresh.select(*HISTORY)),
        history.applied.join(newer, "issue_id", "left_anti").unionByName(newer),
        landed.join(complete, _SCRAPE, "left_anti"),
    )


def start_history(spark: SparkSession, path: str, changes: DataFrame, pages: DataFrame) -> int:
    """Store ``changes`` of a full dump as the current history; ``pages`` only lends its columns.  Returns the version."""
    none = pages.where("false").select("issue_id", "issue_key", "api_date_accessed", "startAt", "total", "values")
    loaded = changes.withColumn("source", F.lit("dump")).select(*HISTORY)
    return tables.publish(spark, path, {"changes": loaded, "applied": none.select(*_SCRAPE), "waiting": none}).number


def refresh_history(spark: SparkSession, path: str, pages: DataFrame) -> History:
    """Apply ``pages`` to the history stored at ``path``; the new tables become current together, after success only."""
    now = tables.current(spark, path)
    done = apply_pages(History(**now.tables), pages)
    return History(**tables.publish(spark, path, vars(done), after=now.number).tables)
