"""Fuse status and assignee changes into hand-off events.

People move an issue to the next status and hand it to the next person in two
quick edits.  A row is *eligible* to join the row before it (in the issue's
change order) when both have the same, known author, change different fields
and lie close in time.  "Close" is ``floor(gap seconds) mod 86400 < (max_minutes
+ 1) * 60``: the minutes of the gap are compared while whole days are ignored,
so a gap of one day and one minute still merges (``wrap_days=False`` compares
the true gap).  Pairing is greedy from the left and a pair never takes a
third row.

Everything runs in one window partitioned by issue, so it shares its shuffle
with the timeline build that follows:

1. ``eligible`` compares each row with ``lag``; it is false on the first row.
2. ``anchor`` is the running max of the row number over rows that are not eligible.
3. A row is absorbed into the one before when ``row_number - anchor`` is odd.
4. A surviving row takes its partner's values with ``lead``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklens.functions.times import seconds_between

ORDER = ["changed_at", "history_num", "item_pos"]


def merge_handoffs(
    changes: DataFrame,
    max_minutes: int = 5,
    wrap_days: bool = True,
    key: str = "issue_key",
    order: list[str] | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """One row per surviving event of each issue.

    ``changes`` holds status and assignee change rows with ``author``,
    ``changed_at``, ``field``, ``from_value``, ``from_string``, ``to_value``,
    ``to_string`` and the ordering columns ``order`` (default: time, numeric
    history id, item position).  ``keep`` names per-issue columns to carry
    through unchanged.

    Returns ``key, event_no, event_at, author, has_status, has_assignee,
    from_status, to_status, from_assignee, to_assignee`` plus ``keep``.
    """
    order = order or ORDER
    keep = keep or []
    rows = changes.where(F.col("field").isin("status", "assignee"))
    w = Window.partitionBy(key).orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    gap = seconds_between(F.lag("changed_at").over(w), F.col("changed_at"))
    limit = (max_minutes + 1) * 60
    close = (F.pmod(gap, F.lit(86400)) < limit) if wrap_days else (gap < limit)
    prev_author = F.lag("author").over(w)
    eligible = (
        prev_author.isNotNull()
        & (F.col("author") == prev_author)
        & (F.col("field") != F.lag("field").over(w))
        & close
    )
    rows = rows.withColumns({"_rn": F.row_number().over(w), "_eligible": F.coalesce(eligible, F.lit(False))})
    rows = rows.withColumn("_anchor", F.max(F.when(~F.col("_eligible"), F.col("_rn"))).over(running))
    rows = rows.withColumn("_absorbed", (F.col("_rn") - F.col("_anchor")) % 2 == 1)

    partner = F.coalesce(F.lead("_absorbed").over(w), F.lit(False))
    nxt = {c: F.lead(c).over(w) for c in ("field", "from_value", "from_string", "to_value", "to_string")}
    rows = rows.withColumns({"_pair": partner, **{f"_next_{c}": e for c, e in nxt.items()}})

    def side(field: str, own: str) -> Column:
        """Value of ``own`` from the row that changes ``field``: this one or its partner."""
        return F.when(F.col("field") == field, F.col(own)).when(
            F.col("_pair") & (F.col("_next_field") == field), F.col(f"_next_{own}")
        )

    has_status = (F.col("field") == "status") | (F.col("_pair") & (F.col("_next_field") == "status"))
    has_assignee = (F.col("field") == "assignee") | (F.col("_pair") & (F.col("_next_field") == "assignee"))
    events = rows.where(~F.col("_absorbed")).select(
        key,
        *keep,
        *order,
        F.col("changed_at").alias("event_at"),
        "author",
        has_status.alias("has_status"),
        has_assignee.alias("has_assignee"),
        side("status", "from_string").alias("from_status"),
        side("status", "to_string").alias("to_status"),
        side("assignee", "from_value").alias("from_assignee"),
        side("assignee", "to_value").alias("to_assignee"),
    )
    events = events.withColumn("event_no", F.row_number().over(w).cast("int"))
    return events.select(
        key,
        *keep,
        "event_no",
        "event_at",
        "author",
        "has_status",
        "has_assignee",
        "from_status",
        "to_status",
        "from_assignee",
        "to_assignee",
    )
