"""Assembling landed API pages into per-issue envelopes.

The tracker's API returns an issue's change log or comments in pages with
``startAt``, ``maxResults``, ``total`` and a list of entries.  A scrape lands
them in any order, may repeat an entry at a page border, may miss pages, and may
itself be repeated later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklens.functions.times import utc_time


def assemble_pages(pages: DataFrame) -> DataFrame:
    """One envelope per issue and ``kind`` from all its landed pages.

    Entries are told apart by their id, and the latest scrape's copy is kept, so
    a later scrape fills gaps of an earlier one.  Returns ``issue_id, issue_key,
    kind, accessed`` (the latest scrape), ``total`` as that scrape counted,
    ``received``, ``complete`` (whether all of them are there) and the entries in
    order of time as ``values``.
    """
    latest = pages.groupBy("issue_id", "kind").agg(
        F.max_by("issue_key", "api_date_accessed").alias("issue_key"), F.max("api_date_accessed").alias("accessed"),
        F.max_by("total", F.struct("api_date_accessed", "total")).alias("total"),
    )
    entries = (
        pages.select("issue_id", "kind", "api_date_accessed", F.explode("values").alias("entry"))
        .groupBy("issue_id", "kind", "entry.id")
        .agg(F.max_by("entry", "api_date_accessed").alias("entry"))
    )
    timed = F.struct(utc_time("entry.created").alias("at"), F.col("entry.id").alias("id"), "entry")
    lists = entries.groupBy("issue_id", "kind").agg(F.transform(F.sort_array(F.collect_list(timed)), lambda e: e["entry"]).alias("values"))
    received = F.coalesce(F.size("values"), F.lit(0)).cast("long")
    return latest.join(lists, ["issue_id", "kind"], "left").select(
        "issue_id", "issue_key", "kind", "accessed", "total", received.alias("received"),
        (received >= F.col("total")).alias("complete"), "values",
    )
