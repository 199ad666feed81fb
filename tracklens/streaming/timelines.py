"""Stored issue timelines that follow the change history as it arrives.

Change files may arrive in any order, and a late change can alter every later
segment of its issue.  The stream's state therefore holds the status and
assignee changes known of each issue.  A batch hands out all changes of the
issues that it touched, and the ordinary timeline build folds them again.  Other
issues are neither read nor written.

Each batch stores its result as one version of the timeline table, numbered
like the batch: mostly a layer with the touched issues only, at first and now and
then the whole table, into which the layers before it are merged.  A batch that is
repeated after a stop finds its version and leaves it alone.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklens.operators.timeline import TIMELINE_COLUMNS, issue_timelines
from tracklens.session import materialize
from tracklens.sources import tables
from tracklens.sources.dumps import flatten_items, workflow_histories
from tracklens.streaming.changes import state_on_disk

TIMELINE_SCHEMA = ("key string, segment_no int, status string, assignee string, date_from timestamp_ntz, "
                   "date_to timestamp_ntz, seconds bigint")


def known_histories(arrivals: DataFrame) -> DataFrame:
    """For every issue that a batch of the stream ``arrivals`` touches, all its ``histories`` so far.

    Histories without a status or assignee change are left out, and so are the
    items of other fields.  A history that arrives again counts once.
    """
    moves, items = workflow_histories(arrivals)
    slim = moves.select("history_id", "issue_id", "issue_key", F.col("author.key").alias("author"), "created", items.alias("items"))
    history = F.struct("history_id", "issue_id", "author", "created", "items")
    return slim.dropDuplicates(["history_id"]).groupBy("issue_key").agg(F.collect_list(history).alias("histories"))


def _layers(spark: SparkSession, path: str) -> tuple[DataFrame | None, list[DataFrame]]:
    """The last table that was stored whole, and the layers stored since, newest first."""
    version, layers = tables.current(spark, path), []
    while version.number and "whole" not in version.tables:
        layers.append(version.tables["touched"])
        version = tables.current(spark, path, version.number - 1)
    return version.tables.get("whole"), layers


def _merge(whole: DataFrame | None, layers: list[DataFrame]) -> DataFrame:
    """Every issue's segments from the newest layer that has the issue, else from ``whole``.

    An issue without a timeline stands in a layer as one row without a segment number.
    """
    aged = reduce(DataFrame.unionByName, [layer.withColumn("_age", F.lit(age)) for age, layer in enumerate(layers)])
    newest = aged.withColumn("_newest", F.min("_age").over(Window.partitionBy("key")))
    merged = newest.where("_age = _newest and segment_no is not null").select(*TIMELINE_COLUMNS)
    return merged if whole is None else merged.unionByName(whole.join(aged.select("key"), "key", "left_anti"))


def streamed_timelines(spark: SparkSession, path: str) -> DataFrame:
    """The timelines stored at ``path``, as of the last finished batch."""
    whole, layers = _layers(spark, path)
    if layers:
        return _merge(whole, layers)
    return spark.createDataFrame([], TIMELINE_SCHEMA) if whole is None else whole


def store_batch(known: DataFrame, batch: int, issues: DataFrame, path: str, iv_to: dt.datetime, merge_every: int) -> None:
    """Rebuild the timelines of the issues in ``known`` and store them as version ``batch + 1`` of ``path``."""
    spark = known.sparkSession
    if tables.current(spark, path).number > batch:
        return  # stored before a stop
    known = materialize(known)
    histories = known.select("issue_key", F.explode("histories").alias("h")).select("issue_key", "h.*")
    built = issue_timelines(flatten_items(histories), issues, iv_to)
    whole, layers = _layers(spark, path)
    if whole is None and not layers:
        tables.publish(spark, path, {"whole": built}, after=batch)
        return
    touched = known.select(F.col("issue_key").alias("key")).join(built, "key", "left")
    if len(layers) + 1 < merge_every:
        tables.publish(spark, path, {"touched": touched}, after=batch)
    else:
        tables.publish(spark, path, {"whole": _merge(whole, [touched, *layers])}, after=batch)


def follow_timelines(changes: DataFrame, issues: DataFrame, path: str, checkpoint: str, iv_to: dt.datetime,
                     merge_every: int = 20) -> None:
    """Bring the timelines at ``path`` up to date with all that has arrived in the stream ``changes``, and stop.

    ``issues`` (``key, created``) is an ordinary table; a change of an issue that
    it lacks gives no timeline until the issue is touched again.  ``path`` and
    ``checkpoint`` belong together: start both anew or neither.
    """
    def store(known: DataFrame, batch: int) -> None:
        store_batch(known, batch, issues, path, iv_to, merge_every)

    with state_on_disk(changes.sparkSession):
        query = (known_histories(changes).writeStream.foreachBatch(store).outputMode("update")
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
