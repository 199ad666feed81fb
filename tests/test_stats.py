"""Distribution operators against brute-force numpy versions on small hand-built values."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tracklens.functions.distributions import t_cdf, t_quantile
from tracklens.operators import stats

# Made-up durations with ties, a single-value facet and a null.
VALUES = [("a", 0.5), ("a", 1.5), ("a", 1.5), ("a", 4.0), ("a", 10.0), ("a", 7.25), ("b", 3.0), ("c", None),
          ("c", 2.0), ("c", 2.0)]


@pytest.fixture(scope="module")
def values(spark):
    return spark.createDataFrame(VALUES, "status string, days double")


def _facet(name):
    return np.array([v for s, v in VALUES if s == name and v is not None])


def test_describe(values):
    got = {r.status: r for r in stats.describe(values, "days", by=("status",)).collect()}
    for s in ("a", "b", "c"):
        x = _facet(s)
        r = got[s]
        assert r["count"] == len(x)
        assert math.isclose(r["mean"], x.mean())
        assert (r["std"] is None) if len(x) == 1 else math.isclose(r["std"], x.std(ddof=1))
        for q, name in ((0.25, "q25"), (0.5, "median"), (0.75, "q75")):
            assert math.isclose(r[name], np.quantile(x, q))


def test_exact_quantiles_with_a_hot_group(spark):
    # Made-up values: one group holds most rows (with many ties), one has a single value, one only nulls.
    rng = np.random.default_rng(7)
    hot = [("hot", float(v)) for v in rng.integers(0, 40, 3000)] + [("hot", float(v)) for v in rng.random(500)]
    rows = hot + [("one", 2.5), ("few", 1.0), ("few", 9.0), ("few", 4.0), ("none", None), ("few", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    probs = (0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0)
    got = {r.g: r for r in stats.exact_quantiles(df, "v", probs, by=("g",)).collect()}
    assert set(got) == {"hot", "one", "few"}
    for g, r in got.items():
        x = np.array([v for k, v in rows if k == g and v is not None])
        for i, p in enumerate(probs):
            assert math.isclose(r[f"q{i}"], np.quantile(x, p), rel_tol=1e-12, abs_tol=1e-12), (g, p)
    overall = stats.exact_quantiles(df, "v", (0.5,)).collect()
    assert math.isclose(overall[0]["q0"], np.quantile([v for _, v in rows if v is not None], 0.5))


def test_histogram_bins(values):
    rows = stats.histogram_bins(values, "days", 3, by=("status",)).collect()
    x = _facet("a")
    counts, edges = np.histogram(x, bins=3, range=(x.min(), x.max()))
    got = sorted((r.bin, r.rows, round(r.lower, 9)) for r in rows if r.status == "a")
    want = [(i + 1, int(c), round(edges[i], 9)) for i, c in enumerate(counts) if c]
    assert got == want
    single = [r for r in rows if r.status == "b"]
    assert [(r.bin, r.rows) for r in single] == [(1, 1)]


def test_histogram_width(values):
    rows = {(r.status, r.bin): r for r in stats.histogram_width(values, "days", 5.0, by=("status",)).collect()}
    assert rows[("a", 0)].rows == 4 and rows[("a", 1)].rows == 1 and rows[("a", 2)].rows == 1
    assert rows[("a", 0)].facet_rows == 6 and rows[("a", 2)].bin_start == 10.0


def test_t_quantile_known_values():
    assert math.isclose(t_quantile(0.975, 10), 2.228138851986273, rel_tol=1e-9)
    assert math.isclose(t_quantile(0.975, 1), 12.706204736174707, rel_tol=1e-9)
    assert abs(t_quantile(0.95, 30) - 1.697261) < 1e-6
    for p, dof in ((0.9, 3), (0.99, 7), (0.6, 120)):
        assert abs(t_cdf(t_quantile(p, dof), dof) - p) < 1e-10


def test_confidence_interval(values):
    got = {r.status: r for r in stats.mean_confidence_interval(values, "days", by=("status",)).collect()}
    x = _facet("a")
    half = t_quantile(0.975, len(x) - 1) * x.std(ddof=1) / math.sqrt(len(x))
    assert math.isclose(got["a"].half_width, half)
    assert got["b"].half_width is None and got["b"].lower is None


def test_gap_curve_matches_loop(spark):
    data = [("d1", 3.0), ("d2", 1.0), ("d3", 1.0), ("d4", 7.5), ("d5", 2.0)]
    df = spark.createDataFrame(data, "assignee string, avg_days double")
    got = [(r.assignee, r.position, r.gap, r.cum_gap, r.measure) for r in
           stats.gap_curve(df, "avg_days", "assignee").orderBy("position").collect()]
    ordered = sorted(data, key=lambda t: (t[1], t[0]))
    s, cum, prev, want = 0.0, 0.0, None, []
    for i, (who, v) in enumerate(ordered, start=1):
        gap = 0.0 if prev is None else v - prev
        d = gap + s
        s = s + d
        cum += gap
        prev = v
        want.append((who, i, gap, cum, s))
    assert got == want


def test_exponential_qq(spark):
    data = [(f"K-{i}", float(v)) for i, v in enumerate([5, 1, 3, 3, 9, 2, 14, 6])]
    df = spark.createDataFrame(data, "key string, hours double")
    rows = stats.exponential_qq(df, "hours", "key").orderBy("rank").collect()
    n = len(data)
    values = sorted(v for _, v in data)
    m = [(i - 0.3175) / (n + 0.365) for i in range(1, n + 1)]
    m[-1] = 0.5 ** (1 / n)
    m[0] = 1 - m[-1]
    q = -np.log(1 - np.array(m))
    slope, intercept = np.polyfit(q, values, 1)
    assert [r.value for r in rows] == values
    assert np.allclose([r.quantile for r in rows], q)
    assert math.isclose(rows[0].slope, slope, rel_tol=1e-9)
    assert math.isclose(rows[0].intercept, intercept, rel_tol=1e-6, abs_tol=1e-9)
    assert math.isclose(rows[0].r, np.corrcoef(q, values)[0, 1], rel_tol=1e-9)


def test_lognormal_percentile(spark):
    data = [("a", 0.4), ("b", 1.0), ("c", 2.0), ("d", 4.0), ("e", 3.0)]
    df = spark.createDataFrame(data, "assignee string, avg_days double")
    rows = {r.assignee: r for r in stats.lognormal_percentile(df, "avg_days", "assignee").collect()}
    logs = np.log([1.0, 2.0, 4.0, 3.0])
    mu, sigma = logs.mean(), logs.std()
    assert "a" not in rows
    for who, v in data[1:]:
        z = (math.log(v) - mu) / sigma
        assert abs(rows[who].below - 0.5 * (1 + math.erf(z / math.sqrt(2)))) < 1e-6


def test_pareto_fit(spark):
    df = spark.createDataFrame([(2.0,), (2.0,), (3.0,), (5.0,), (3.0,), (0.0,)], "hours double")
    r = stats.pareto_fit(df, "hours").first()
    x = np.array([2.0, 2.0, 3.0, 5.0, 3.0])
    assert r.n == 5 and r.scale == 2.0
    assert math.isclose(r.shape, 1 / (np.log(x).mean() - math.log(2.0)))


def test_pareto_fit_edge_cases(spark):
    empty = stats.pareto_fit(spark.createDataFrame([(0.0,), (-1.0,), (None,)], "hours double"), "hours").first()
    assert empty.n == 0 and empty.scale is None and empty.shape is None
    same = stats.pareto_fit(spark.createDataFrame([(4.0,), (4.0,)], "hours double"), "hours").first()
    assert same.n == 2 and same.scale == 4.0 and same.shape is None
    # The most frequent value wins over a smaller, rarer one.
    many = stats.pareto_fit(spark.createDataFrame([(1.0,), (7.0,), (7.0,), (9.0,)], "hours double"), "hours").first()
    assert many.n == 4 and many.scale == 7.0


def test_approx_quantiles_rank_bound(spark):
    x = np.arange(1, 1001, dtype=float)
    df = spark.createDataFrame([(float(v),) for v in x], "days double")
    r = stats.approx_quantiles(df, "days").first()
    for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
        assert abs(r[name] - math.ceil(p * len(x))) <= 0.01 * len(x)


def test_gap_curve_measure_leaves_the_double_range_and_equal_values_stay_in_order(spark):
    # Made-up averages: equal ones first, then steps of one, more than the measure can double.
    rows = [(f"d{i:05d}", float(max(0, i - 500))) for i in range(3500)]
    got = stats.gap_curve(spark.createDataFrame(rows, "who string, v double"), "v", "who").orderBy("position").collect()
    s, want = 0.0, []
    for i, (who, v) in enumerate(rows):
        s += (v - rows[i - 1][1] if i else 0.0) + s
        want.append((who, i + 1, v, s if s < math.inf else None))
    assert [(r.who, r.position, r.cum_gap, r.measure) for r in got] == want


def test_missing_facet_is_described_like_any_other(spark):
    rows = [(None, 1.0), (None, 2.0), (None, 4.0), ("a", 5.0), ("b", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r["count"], r.q25, r["median"], r["max"]) for r in stats.describe(df, "v", ("g",)).collect()}
    assert got == {None: (3, 1.5, 2.0, 4.0), "a": (1, 5.0, 5.0, 5.0), "b": (0, None, None, None)}
    bins = stats.histogram_width(df, "v", 2.0, by=("g",)).collect()
    assert sorted((r.g or "", r.bin, r.rows, r.facet_rows) for r in bins) == [
        ("", 0, 1, 3), ("", 1, 1, 3), ("", 2, 1, 3), ("a", 2, 1, 1)]


@pytest.mark.parametrize("density,law", [
    (stats.pareto_density(1.5, 2.0), lambda x: 1.5 * 2.0**1.5 / x**2.5 if x >= 2 else 0.0),
    (stats.exponential_density(4.0), lambda x: math.exp(-x / 4) / 4),
    (stats.lognormal_density(1.0, 0.5), lambda x: math.exp(-((math.log(x) - 1) ** 2) / 0.5) / x),
])
def test_density_is_scaled_to_the_tallest_bin(spark, density, law):
    df = spark.createDataFrame([(1.0,), (1.5,), (2.5,), (2.6,), (2.7,), (9.0,)], "v double")
    got = stats.density_overlay(df, "v", density, bins=8).orderBy("bin").collect()
    assert [r.rows for r in got] == [2, 3, 0, 0, 0, 0, 0, 1]
    want = [law(i + 1.5) for i in range(8)]
    assert np.allclose([r.curve for r in got], [3 * w / max(want) for w in want])
