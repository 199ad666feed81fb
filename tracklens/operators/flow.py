"""How issues flow through the status groups: counts per day, and the routes they take.

Both start from timeline segments with their status group (``map_statuses``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklens.functions.times import seconds_between


def cumulative_flow(segments: DataFrame, groups: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Issues standing in each group at the end of each day from ``first`` to ``last``, and how many entered and left.

    Takes ``key, segment_no, status_group, date_from, date_to``.  A segment gives
    one entry and one exit, however many days it lasts; the counts of a day are
    running sums of those.  Neighbours in the same group count as one stay, and
    stays that end before midnight leave no trace.  One row per day and group of
    ``groups (status_group)`` and for the null group, ``day, status_group,
    issues, entered, left_group``, with zeros where nothing happened.
    """
    midnight = F.to_date("date_to")  # a segment that ends at midnight still stands there at the end of the day before
    stays = segments.select("key", "segment_no", "status_group", F.to_date("date_from").alias("start"), midnight.alias("gone"))
    stays = stays.where("gone is null or start < gone")
    by_issue = Window.partitionBy("key").orderBy("segment_no")

    def changes(neighbour: Column) -> Column:
        return neighbour.isNull() | ~neighbour["group"].eqNullSafe(F.col("status_group"))

    own = F.struct(F.col("status_group").alias("group"))
    marked = stays.select("status_group", "start", "gone", changes(F.lag(own).over(by_issue)).alias("enters"), changes(F.lead(own).over(by_issue)).alias("leaves"))
    moves = marked.select("status_group", F.inline(F.array(
        F.struct(F.when(F.col("enters"), F.col("start")).alias("day"), F.lit(1).alias("entered"), F.lit(0).alias("left_group")),
        F.struct(F.when(F.col("leaves"), F.col("gone")).alias("day"), F.lit(0).alias("entered"), F.lit(1).alias("left_group")),
    )))
    before = first - dt.timedelta(days=1)
    day = F.greatest(F.col("day"), F.lit(before))
    daily = moves.where(F.col("day") <= F.lit(last)).groupBy(day.alias("day"), "status_group").agg(
        F.sum("entered").alias("entered"), F.sum("left_group").alias("left_group"))
    days = F.explode(F.sequence(F.lit(before), F.lit(last)))
    every = groups.select("status_group").union(segments.sparkSession.range(1).select(F.lit(None).cast("string"))).distinct()
    grid = every.select("status_group", days.alias("day")).withColumns({"entered": F.lit(0), "left_group": F.lit(0)})
    counted = daily.unionByName(grid).groupBy("day", "status_group").agg(F.sum("entered").alias("entered"), F.sum("left_group").alias("left_group"))
    running = Window.partitionBy("status_group").orderBy("day")
    return counted.select(
        "day", "status_group", F.sum(F.col("entered") - F.col("left_group")).over(running).alias("issues"), "entered", "left_group",
    ).where(F.col("day") >= F.lit(first))


def workflow_paths(segments: DataFrame) -> DataFrame:
    """The routes that issues took through the groups, with equal neighbours as one step.

    Takes ``key, segment_no, status, status_group, date_from, date_to``; a status
    without a group stands under its own name, a null one is left out.  Returns
    per distinct route ``path, issues, share`` of all issues with a route,
    ``reworked`` (a step comes twice) and ``avg_days, max_days`` from the start
    of the first segment to that of the last.
    """
    by_issue = Window.partitionBy("key").orderBy("segment_no")
    named = segments.withColumn("name", F.coalesce("status_group", "status"))
    # Steps that repeat the one before are dropped first, so an issue's list holds real moves only.
    step = named.where("name is not null").withColumn("previous", F.lag("name").over(by_issue)).where("previous is null or previous <> name")
    routes = step.groupBy("key").agg(F.transform(F.sort_array(F.collect_list(F.struct("segment_no", "name"))), lambda s: s["name"]).alias("path"))
    ends = segments.groupBy("key").agg(F.min_by("date_from", "segment_no").alias("first"), F.max_by("date_from", "segment_no").alias("last"))
    spans = ends.select("key", seconds_between(F.col("first"), F.col("last")).alias("seconds"))
    days = F.col("seconds") / 86400
    counted = routes.join(spans, "key").groupBy("path").agg(F.count("*").alias("issues"), F.avg(days).alias("avg_days"), F.max(days).alias("max_days"))
    total = routes.agg(F.count("*").alias("total"))
    return counted.join(F.broadcast(total)).select(
        "path", "issues", (F.col("issues") / F.col("total")).alias("share"),
        (F.size(F.array_distinct("path")) < F.size("path")).alias("reworked"), "avg_days", "max_days")
