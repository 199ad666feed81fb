"""How long issues live and stand still, and where their history contradicts itself."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklens.functions.ranking import running_total
from tracklens.functions.times import ntz, seconds_between
from tracklens.operators.tickets import TERMINAL_STATUSES, resolved_or_terminal
from tracklens.session import materialize


def status_stays(timelines: DataFrame) -> DataFrame:
    """Neighbouring segments of equal status as one stay: ``key, status, assignee, since, seconds, finished``.

    Two null statuses are equal.  ``assignee`` is that of the open segment, null in finished stays.
    """
    by_issue = Window.partitionBy("key").orderBy("segment_no")
    moved = (~F.col("status").eqNullSafe(F.lag("status").over(by_issue))).cast("int")
    numbered = timelines.withColumn("_moved", moved).withColumn("_stay", F.sum("_moved").over(by_issue))
    is_open = F.col("date_to").isNull()
    return numbered.groupBy("key", "_stay", "status").agg(
        F.max(F.when(is_open, F.col("assignee"))).alias("assignee"), F.min("date_from").alias("since"),
        F.sum("seconds").alias("seconds"), (~F.bool_or(is_open)).alias("finished")).drop("_stay")


def halted_issues(timelines: DataFrame, issues: DataFrame, terminal: tuple[str, ...] = TERMINAL_STATUSES) -> DataFrame:
    """Every unresolved issue's present stay, and the share of finished stays in that status that were shorter.

    Finished stays are counted per status and length, and running totals of the
    counts rank a length, so a very common status is spread over many tasks.
    ``longer_than`` is null in a status that no issue has left yet.
    """
    stays = materialize(status_stays(timelines))
    lengths = stays.groupBy("status", "seconds").agg(F.count_if("finished").alias("ended"))
    ranked = running_total(lengths, F.col("ended"), ["seconds"], by=["status"], alias="upto")
    shorter = ranked.select(F.col("status").alias("_status"), F.col("seconds").alias("_seconds"), (F.col("upto") - F.col("ended")).alias("shorter"))
    totals = lengths.groupBy(F.col("status").alias("_of")).agg(F.sum("ended").alias("finished"))
    unresolved = issues.where(~F.coalesce(resolved_or_terminal(terminal), F.lit(False)))
    present = stays.where("not finished").drop("finished").join(unresolved.select("key"), "key", "left_semi")
    placed = present.join(shorter, F.col("status").eqNullSafe(F.col("_status")) & (F.col("seconds") == F.col("_seconds")))
    return placed.join(totals, F.col("status").eqNullSafe(F.col("_of"))).select(
        "key", "status", "assignee", "since", (F.col("seconds") / 86400).alias("days"), "finished",
        F.try_divide("shorter", "finished").alias("longer_than"))


def issue_lifetimes(issues: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per issue type and age in days at which issues were resolved: the share still open after that day.

    The product-limit estimate: issues that are open at ``as_of`` count as at
    risk up to their present age.  Issues resolved before their creation are left out.
    """
    ended = F.coalesce(F.col("resolved_at") < ntz(as_of), F.lit(False))
    until = F.when(ended, F.col("resolved_at")).otherwise(ntz(as_of))
    watched = issues.where((F.col("created") < ntz(as_of)) & (until >= F.col("created")))
    day = F.floor(seconds_between(F.col("created"), until) / 86400).cast("int")
    # One row per type and day from here on, however many issues there are.
    ages = watched.groupBy("issue_type", day.alias("day")).agg(F.count("*").alias("issues"), F.count_if(ended).alias("resolved"))
    by_type = Window.partitionBy("issue_type")
    at_risk = F.sum("issues").over(by_type.orderBy(F.col("day").desc()))
    ends = ages.withColumn("at_risk", at_risk).where("resolved > 0")
    share = F.product(1 - F.col("resolved") / F.col("at_risk")).over(by_type.orderBy("day"))
    return ends.select("issue_type", "day", "at_risk", "resolved", share.alias("open_share"))


def history_contradictions(changes: DataFrame, issues: DataFrame) -> DataFrame:
    """Status and assignee changes that do not fit the change before them (``gap``) or the issue itself (``end``).

    A gap is a change that starts from another value than the one before it
    left.  An end is the last change made before the issue was exported, where
    the export shows another value.  Two nulls are equal; issues missing from
    ``issues`` are checked for gaps only.
    """
    def side(text: str, value: str) -> Column:
        return F.when(F.col("field") == "status", F.col(text)).otherwise(F.col(value))

    known = issues.select(F.col("id").alias("issue_id"), "accessed", F.col("status").alias("_status"), F.col("assignee").alias("_assignee"))
    rows = changes.where(F.col("field").isin("status", "assignee")).join(known, "issue_id", "left").withColumns({
        "_from": side("from_string", "from_value"), "_to": side("to_string", "to_value"), "_now": side("_status", "_assignee")})
    order = Window.partitionBy("issue_id", "field").orderBy("changed_at", "history_num", "item_pos")
    before, after = F.lag(F.struct(F.col("_to").alias("value"))).over(order), F.lead("changed_at").over(order)
    rows = rows.withColumns({"_before": before, "_last": (F.col("changed_at") <= F.col("accessed")) & (after.isNull() | (after > F.col("accessed")))})

    def problem(name: str, expected: Column, found: Column, possible: Column) -> Column:
        return F.when(possible & ~expected.eqNullSafe(found), F.struct(F.lit(name).alias("problem"), expected.alias("expected"), found.alias("found")))

    problems = F.array_compact(F.array(
        problem("gap", F.col("_before.value"), F.col("_from"), F.col("_before").isNotNull()),
        problem("end", F.col("_to"), F.col("_now"), F.col("_last"))))
    found = rows.select("issue_key", "field", "history_id", "item_pos", "changed_at", F.inline(problems))
    return found.select("issue_key", "field", "problem", "history_id", "item_pos", "changed_at", "expected", "found")
