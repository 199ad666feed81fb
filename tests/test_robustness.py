"""Results that must not depend on the session, the order of nested fields or other runs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tracklens.functions.times import hour_boundaries, ntz, seconds_between
from tracklens.operators.activity import transition_frequency
from tracklens.operators.developers import export_anonymous
from tracklens.sources.dumps import CHANGE_SCHEMA, normalise_changes, read_dump
from tracklens.sources.pages import assemble_pages


def test_durations_ignore_clock_changes_of_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Europe/Ljubljana"):
            spark.conf.set("spark.sql.session.timeZone", name)
            start, end = ntz("2019-03-31 01:50:00.900"), ntz("2019-03-31 02:10:00.100")
            row = spark.range(1).select(seconds_between(start, end), seconds_between(end, start), hour_boundaries(start, end)).first()
            assert tuple(row) == (1199, -1199, 1), name
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_nested_fields_are_matched_by_name(spark, sf0001, tmp_path):
    raw = spark.read.parquet(os.path.join(sf0001, "change_events.parquet"))
    names = raw.schema["items"].dataType.elementType.names
    turned = raw.withColumn("items", F.transform("items", lambda x: F.struct(*[x[n].alias(n) for n in reversed(names)])))
    turned.write.parquet(str(tmp_path / "turned"))
    got = normalise_changes(read_dump(spark, str(tmp_path / "turned"), CHANGE_SCHEMA), with_seq=False)
    want = normalise_changes(read_dump(spark, os.path.join(sf0001, "change_events.parquet"), CHANGE_SCHEMA), with_seq=False)
    assert got.exceptAll(want).count() == 0 and got.count() == want.count()


def test_top_transitions_by_type_are_the_largest(spark):
    import datetime as dt

    from tracklens.functions.times import Interval

    rows = [(f"K{i}", "A", "B") for i in range(3)] + [("K9", "B", "C")] * 5
    changes = spark.createDataFrame(rows, "issue_key string, from_string string, to_string string").withColumns(
        {"field": F.lit("status"), "changed_at": ntz("2019-10-05 00:00:00"), "year": F.lit(2019), "month": F.lit(10)}
    )
    issues = spark.createDataFrame([*[(f"K{i}", "Bug", "P") for i in range(3)], ("K9", "Task", "P")], "key string, issue_type string, priority string")
    top = transition_frequency(changes, issues, Interval(dt.datetime(2019, 10, 1), dt.datetime(2020, 1, 1)), limit=1, by_issue_type=True)
    assert [(r.issue_type, r.total_transitions) for r in top.collect()] == [("Task", 5)]


def test_pages_are_assembled_across_gaps_overlaps_and_repeats(spark):
    def entry(number, body="old"):
        return {"id": str(number), "created": f"2020-01-0{number}T10:00:00.000+0000", "body": body}

    schema = ("issue_id string, issue_key string, kind string, api_date_accessed string, startAt int, maxResults int, total int, "
              "values array<struct<id:string,created:string,body:string>>")
    first, later = "2020-01-11 10:00:00", "2020-01-12 10:00:00"
    pages = [("1", "K1", "comment", first, 0, 2, 4, [entry(1), entry(2)]), ("1", "K1", "comment", first, 0, 2, 4, [entry(1), entry(2)]),
             ("1", "K1", "comment", first, 2, 2, 4, [entry(2), entry(3)]), ("1", "K1", "comment", later, 2, 2, 4, [entry(3, "new"), entry(4)]),
             ("2", "K2", "comment", first, 0, 2, 3, [entry(1), entry(2)]), ("3", "K3", "changelog", first, 0, 2, 0, [])]
    got = {r.issue_id: r for r in assemble_pages(spark.createDataFrame(pages, schema)).collect()}
    assert [(v.id, v.body) for v in got["1"]["values"]] == [("1", "old"), ("2", "old"), ("3", "new"), ("4", "old")]
    assert [(got[i].received, got[i].complete) for i in "123"] == [(4, True), (2, False), (0, True)]


def test_exported_statuses_keep_their_spaces(spark, tmp_path):
    grid = spark.createDataFrame([("d1", " In Review ", 1, 2, 0, 1.5, 2.0, 1.0)],
                                 "developer string, status string, unique_issues long, issues long, reassignments long, "
                                 "avg_days double, max_days double, min_days double")
    export_anonymous(grid, str(tmp_path / "grid"))
    back = spark.read.option("header", True).csv(str(tmp_path / "grid"))
    assert back.first().status == " In Review " and "developer" not in back.columns
