"""Issue, change-log and ticket reports against their DuckDB restatements, on sf0.01 and the odd tables."""

from __future__ import annotations

import pytest

from tracklens.operators import activity
from tracklens.plans import reports


def test_activity_profile_counts_absent_cells_as_zero(spark, sf001):
    import numpy as np

    matrix = reports.author_field_matrix(spark, sf001).toPandas()
    wide = matrix.pivot(index="author", columns="field", values="changes").fillna(0)
    got = {r.field: r for r in reports.field_activity_profile(spark, sf001).collect()}
    for field in wide.columns:
        col = wide[field].to_numpy(dtype=float)
        r = got[field]
        assert r.authors == len(col)
        assert abs(r.mean - col.mean()) < 1e-9
        assert abs(r.std - col.std(ddof=1)) < 1e-9
        for q, name in ((0.25, "q25"), (0.5, "median"), (0.75, "q75")):
            assert abs(getattr(r, name) - np.quantile(col, q)) < 1e-9
        assert r.min == col.min() and r.max == col.max()


def test_top_weekly_series_totals(spark, sf001):
    rows = reports.top_weekly_series(spark, sf001).collect()
    series = {r.series for r in rows}
    assert "ALL" in series and len(series) <= 6
    for s in series:
        part = [r for r in rows if r.series == s]
        if s != "ALL":
            assert sum(r.transitions for r in part) == part[0].series_total


def test_weekly_series_of_the_busiest_types(spark):
    # Made-up status changes: one row each.
    moves = [("Bug", 2019, 40)] * 3 + [("Bug", 2019, 41)] + [("Epic", 2019, 40)] * 2 + [("Task", 2019, 41)] + [(None, 2019, 41)] * 9
    df = spark.createDataFrame(moves, "issue_type string, year int, week int")
    got = {tuple(r) for r in activity.top_weekly_series(df, k=2, dim="issue_type").collect()}
    assert got == {("Bug", 2019, 40, 3, 4), ("Bug", 2019, 41, 1, 4), ("Epic", 2019, 40, 2, 2),
                   ("ALL", 2019, 40, 5, 16), ("ALL", 2019, 41, 11, 16)}
