"""Versioned tables, history refreshes, JSON arrays and field usage."""

from __future__ import annotations

import gzip
import io
import json
import random
import re

import pytest
from pyspark.sql import functions as F
from tracklens.sources import dumps, json_arrays, refresh, tables
from tracklens.sources.catalogue import field_usage

PAGES = ("issue_id string, issue_key string, kind string, api_date_accessed string, startAt int, maxResults int, total int, "
         "values array<struct<id:string,author:struct<key:string>,created:string,updated:string,body:string,"
         "items:array<struct<field:string,`from`:string,fromString:string,`to`:string,toString:string>>>>")
CHANGES = ("history_id string, item_pos int, issue_id string, issue_key string, author string, changed_at timestamp_ntz, field string, "
           "from_value string, from_string string, to_value string, to_string string")


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_tables_come_back_as_written(spark, tmp_path):
    rows = [("", 1, "a"), (None, 2, "b"), ("=x/ y%", None, "c"), ("é", 4, None)]
    df = spark.createDataFrame(rows, "status string, year int, other string")
    for parts in ([], ["status"], ["year", "status"]):
        assert _rows(tables.store(df, f"file://{tmp_path}/t", parts)) == _rows(df)
        assert tables.store(df.where("false"), f"file://{tmp_path}/t", parts).collect() == []
    plan = tables.store(df, f"file://{tmp_path}/t", ["status"]).where("status = 'é'")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*status_is", plan)  # a filter on the text still skips folders


def test_a_stopped_run_changes_nothing(spark, tmp_path):
    path, df = str(tmp_path / "t"), spark.range(3)
    assert tables.current(spark, path).number == 0
    first = tables.publish(spark, path, {"a": df, "b": df})
    broken = df.select(F.raise_error(F.lit("stopped")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        tables.publish(spark, path, {"a": df.limit(1), "b": broken})
    now = tables.current(spark, path)
    assert now.number == first.number == 1 and now.tables["a"].count() == 3
    tables.publish(spark, path, {"a": df.limit(1)}, after=1)
    with pytest.raises(tables.VersionConflict):
        tables.publish(spark, path, {"a": df}, after=1)
    assert tables.current(spark, path).tables["a"].count() == 1 and first.tables["b"].count() == 3


def _page(issue, accessed, start, total, ids, kind="changelog"):
    """A made-up page whose entries each change one field, but for ids that end in 0."""
    entries = [(i, ("ann",), "2020-01-05T10:00:00.000+0100", None, None, [] if i and i.endswith("0") else [("status", "1", "Open", "2", f"to {i}")]) for i in ids]
    return (issue, f"K-{issue}", kind, accessed, start, 2, total, entries)


def test_complete_scrapes_replace_an_issues_history(spark, tmp_path):
    pages = [
        _page("1", "2020-01-11", 0, 3, ["a1", "a2"]), _page("1", "2020-01-11", 2, 3, ["a2", "a3"]),  # overlaps, complete
        _page("1", "2020-01-12", 0, 4, ["a1", "a2"]), _page("1", "2020-01-12", 2, 4, ["a3"]),  # later, but one entry is missing
        _page("2", "2020-01-11", 0, 0, []), _page("3", "2020-01-11", 0, 1, ["c10"]), _page("4", "2020-01-11", 0, 2, ["d1", None]),
        _page("5", "2020-01-11", 0, 1, ["e1"], "comment"),
    ]
    old = [(f"h{i}", 0, str(i), f"K-{i}", "bob", None, "status", None, None, None, "old") for i in range(1, 7)]
    table, changes = spark.createDataFrame(pages, PAGES), spark.createDataFrame(old, CHANGES)
    want = [("1", "a1"), ("1", "a2"), ("1", "a3"), ("4", "h4"), ("5", "h5"), ("6", "h6")]

    def held(history):
        return sorted((r.issue_id, r.history_id) for r in history.changes.collect())

    whole = str(tmp_path / "whole")
    refresh.start_history(spark, whole, changes, table)
    done = refresh.refresh_history(spark, whole, table)
    assert held(done) == want and {r.issue_id for r in done.waiting.collect()} == {"1", "4"}
    again = refresh.refresh_history(spark, whole, table)
    assert _rows(again.changes) == _rows(done.changes) and _rows(again.waiting) == _rows(done.waiting)

    single = str(tmp_path / "single")  # the same pages, a few at a time and the latest first
    refresh.start_history(spark, single, changes, table)
    for accessed in ("2020-01-12", "2020-01-11"):
        for start in (2, 0):
            last = refresh.refresh_history(spark, single, table.where((F.col("api_date_accessed") == accessed) & (F.col("startAt") == start)))
    assert _rows(last.changes) == _rows(done.changes)
    late = spark.createDataFrame([_page("1", "2020-01-12", 3, 4, ["a4"])], PAGES)  # the missing page lands
    assert held(refresh.refresh_history(spark, single, late)) == sorted([*want, ("1", "a4")])


@pytest.mark.parametrize("size", [1, 7, 1 << 20])
def test_array_elements_are_cut_apart(size):
    values = [{"a": 'x"]},[{\\', "b": [1, {"c": []}]}, None, "te,xt", 12, [], {}, "é\n\t 東", {"long": "y" * 5000}]
    for text in (json.dumps(values), "\n \n" + json.dumps(values, indent=2, ensure_ascii=False) + "\n"):
        assert [json.loads(e) for e in json_arrays.array_elements(io.StringIO(text), size)] == values
    assert list(json_arrays.array_elements(io.StringIO(" [ ] "), size)) == []
    for broken in ('[{"a": 1}', '{"a": 1}', '[1] [2]', '["a', "x"):
        with pytest.raises(ValueError):
            list(json_arrays.array_elements(io.StringIO(broken), size))


def test_only_filled_fields_count(spark):
    kind = ("id string, api_date_accessed string, fields struct<text:string,list:array<string>,who:struct<key:string,team:struct<name:string>>,"
            "points:double,`odd.name`:string>")
    rows = [("1", "1", ("old", ["x"], None, 1.0, "x")), ("1", "2", ("", [], (None, ("",)), 0.0, None)), ("2", "1", (" ", [None], (None, ("a",)), None, "y"))]
    catalogue = [("text", "Text"), ("list", "Many"), ("who", "who"), ("points", "Team"), ("odd.name", "Team"), ("gone", "Gone")]
    changes = [("K-1", "TEXT"), ("K-1", "text"), ("K-2", "team"), ("K-2", "Team "), ("K-2", None), ("K-3", "gone")]
    found = field_usage(spark.createDataFrame(rows, kind), spark.createDataFrame(changes, "issue_key string, field string"),
                        spark.createDataFrame(catalogue, "key string, name string"))
    assert {tuple(r) for r in found.collect()} == {
        ("text", "Text", True, 1, 2, 1), ("list", "Many", True, 1, 0, 0), ("who", "who", True, 1, 0, 0), ("points", "Team", True, 1, 1, 1),
        ("odd.name", "Team", True, 1, 1, 1), ("gone", "Gone", False, None, 1, 1)}
