"""Feature encodings, splits, metrics and tree explanations on small hand-built rows."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from pyspark.ml.functions import array_to_vector
from tracklens.operators import explain, features, models


def test_merge_and_omit(spark):
    # Made-up label spellings, with a null and a repeated rule.
    rows = spark.createDataFrame([("K1", "Backend"), ("K2", "temp"), ("K3", None), ("K4", "other"), ("K5", "Backend")],
                                 "key string, label string")
    rules = spark.createDataFrame([("Backend", "backend", False), ("temp", None, True), ("Backend", "backend", False)],
                                  "value string, canonical string, omit boolean")
    got = sorted((r.key, r.label) for r in features.merge_and_omit(rows, "label", rules.dropDuplicates()).collect())
    assert got == [("K1", "backend"), ("K3", None), ("K4", "other"), ("K5", "backend")]


def test_ordinal_codes(spark):
    df = spark.createDataFrame([("Blocker",), ("minor",), (None,), ("Trivial",)], "priority string")
    got = [r.code for r in features.ordinal_encode(df, "priority", features.PRIORITY_CODES, "code").collect()]
    assert got == [4, None, None, 0]


def test_support_threshold(spark):
    rows = [("a",)] * 49 + [("b",)] * 50 + [(None,)] * 60
    df = spark.createDataFrame(rows, "label string")
    got = {(r.value, r.support) for r in features.one_hot_min_support(df, "label").collect()}
    assert got == {("b", 50)}


def test_frequent_classes_boundary(spark):
    rows = [(f"K{i}", "dev_a") for i in range(200)] + [(f"K{i}", "dev_b") for i in range(201)]
    df = spark.createDataFrame(rows, "key string, developer string")
    kept = {r.developer for r in features.frequent_classes(df, "developer").collect()}
    assert kept == {"dev_b"}


def test_indicators_collapse_under_min(spark):
    rows = spark.createDataFrame([("K1", "x"), ("K1", "y"), ("K2", "x"), ("K2", "x")], "key string, label string")
    vocab = spark.createDataFrame([("x",), ("y",)], "value string")
    every = {r.key: r.on for r in features.present_in_every_row(rows, ["key"], "label", vocab, "on").collect()}
    anyrow = {r.key: r.on for r in features.present_in_any_row(rows, ["key"], "label", vocab, "on").collect()}
    assert every == {"K1": [], "K2": ["x"]}
    assert anyrow == {"K1": ["x", "y"], "K2": ["x"]}


def test_enumerate_values(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("b",), ("C",)], "v string")
    got = {r.value: r.code for r in features.enumerate_values(df, "v").collect()}
    assert got == {"C": 0, "a": 1, "b": 2}


def test_holdout_is_deterministic_and_near_a_fifth(spark):
    df = spark.range(5000).selectExpr("concat('K-', id) AS key")
    a = {r.key: r.split for r in features.holdout_split(df).collect()}
    b = {r.key: r.split for r in features.holdout_split(df.repartition(7).orderBy("key")).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert 0.18 <= share <= 0.22


def test_stratified_split_exact_counts(spark):
    rows = [(f"K{i}", c) for c, n in ((0, 7), (1, 12), (2, 1)) for i in range(n)]
    df = spark.createDataFrame(rows, "key string, developer_code int")
    out = features.stratified_split(df, "developer_code", ["key"]).collect()
    for c, n in ((0, 7), (1, 12), (2, 1)):
        tests = sum(1 for r in out if r.developer_code == c and r.split == "test")
        assert tests == math.floor(0.2 * n + 0.5)


def test_dataset_variants(spark):
    df = spark.createDataFrame([("K1", 0.5, 3.0, 2.0, 0.0), ("K2", 40.0, 900.0, 1.0, 1.0)],
                               "key string, days double, hours double, comments double, cycling double")
    out = features.dataset_variants(df).collect()
    got = sorted((r.variant, r.full, r.key, r.comments) for r in out)
    assert ("1d", False, "K1", None) in got and ("1d", True, "K1", 2.0) in got
    assert all(r.key != "K2" for r in out if r.variant in ("1m", "10d", "1d"))
    assert len(out) == 2 * 5 + 2 * 2


def test_regression_metrics_round_half_even(spark):
    pred = spark.createDataFrame([(2.0, 2.5), (4.0, 3.5)], "actual double, prediction double")
    r = models.regression_metrics(pred).first()
    assert r.rmse == 0.0 and r.mae == 0.0 and r.r2 == 1.0


def test_classification_report(spark):
    pred = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (1, 1), (2, 1)], "actual int, prediction int")
    cells = models.confusion_matrix(pred)
    report = {r.label: r for r in models.classification_report(cells).collect()}
    assert math.isclose(report["1"].precision, 2 / 4) and math.isclose(report["1"].recall, 1.0)
    assert report["2"].precision == 0.0 and report["2"].f1 == 0.0
    assert math.isclose(report["accuracy"].f1, 3 / 5) and report["accuracy"].support == 5
    f1s = [report[c].f1 for c in ("0", "1", "2")]
    assert math.isclose(report["macro avg"].f1, sum(f1s) / 3)


def _tiny_tree():
    # Root splits feature 0 at 0.5; its right child splits feature 1 at 1.5.
    t = {
        "left": np.array([1, -1, 3, -1, -1]), "right": np.array([2, -1, 4, -1, -1]),
        "feature": np.array([0, -1, 1, -1, -1]), "threshold": np.array([0.5, 0, 1.5, 0, 0]),
        "value": np.array([0.0, 10.0, 0.0, 20.0, 50.0]), "cover": np.array([10.0, 4.0, 6.0, 2.0, 4.0]),
        "weight": 1.0, "root": 0,
    }
    return t


def _cond_expectation(t, x, subset, node=0):
    if t["left"][node] < 0:
        return t["value"][node]
    f = t["feature"][node]
    l, r = t["left"][node], t["right"][node]
    if f in subset:
        return _cond_expectation(t, x, subset, l if x[f] <= t["threshold"][node] else r)
    c = t["cover"][l] + t["cover"][r]
    return (t["cover"][l] * _cond_expectation(t, x, subset, l) + t["cover"][r] * _cond_expectation(t, x, subset, r)) / c


def _deep_tree():
    # Feature 0 is tested again below feature 1, so one path holds it twice.
    t = {
        "left": np.array([1, -1, 3, 5, -1, -1, -1]), "right": np.array([2, -1, 4, 6, -1, -1, -1]),
        "feature": np.array([0, -1, 1, 0, -1, -1, -1]), "threshold": np.array([0.5, 0, 1.5, 2.0, 0, 0, 0]),
        "value": np.array([0.0, 10.0, 0.0, 0.0, 50.0, 20.0, 35.0]), "cover": np.array([12.0, 4.0, 8.0, 5.0, 3.0, 2.0, 3.0]),
        "weight": 1.0, "root": 0,
    }
    return t


@pytest.mark.parametrize("tree", [_tiny_tree, _deep_tree])
@pytest.mark.parametrize("x", [np.array([0.0, 0.0, 9.0]), np.array([1.0, 2.0, 0.0]), np.array([1.0, 1.0, 1.0])])
def test_tree_shap_matches_brute_force(x, tree):
    t = tree()
    n = 3
    phi, prediction = explain.tree_attributions(t, x[None, :])
    phi = phi[0]
    brute = np.zeros(n)
    for i in range(n):
        others = [j for j in range(n) if j != i]
        for k in range(n):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(n - k - 1) / math.factorial(n)
                brute[i] += w * (_cond_expectation(t, x, set(s) | {i}) - _cond_expectation(t, x, set(s)))
    assert np.allclose(phi, brute)
    assert math.isclose(explain.expected_value(t) + phi.sum(), prediction[0])
    assert phi[2] == 0.0


def _jobs_of(spark, work):
    """The result of ``work`` and how many Spark jobs it took."""
    group = f"counted-{id(work)}"
    spark.sparkContext.setJobGroup(group, "counted")
    try:
        return work(), len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def _class_rows(spark, classes):
    """Made-up rows: class ``c`` lies around the ``c``-th point of a circle."""
    rnd = np.random.default_rng(3)
    turn = 2 * np.pi * np.arange(classes) / classes
    rows = [(f"K{i}", i % classes, [float(v) for v in (np.cos(turn[i % classes]), np.sin(turn[i % classes])) + rnd.normal(0, 0.02, 2)])
            for i in range(40 * classes)]
    return spark.createDataFrame(rows, "key string, code int, rff array<double>").cache()


def test_machines_of_all_classes_share_their_passes(spark):
    rows = _class_rows(spark, 12)
    (classes, weights), jobs = _jobs_of(spark, lambda: models.one_vs_rest_machines(rows, "code", c=100.0, passes=60))
    found = models.machine_predictions(rows, ["key", "code"], classes, weights).collect()
    assert len(found) == 480 and all(r.prediction == r.code for r in found)
    assert jobs < 12 * 20  # each of 12 machines on its own reads the rows dozens of times


def test_boosted_classes_learn_all_classes_with_each_tree(spark):
    rows = _class_rows(spark, 12).withColumn("features", array_to_vector("rff"))
    found = models.boosted_classes(rows, rows, ["key", "code"], "code", rounds=4).collect()
    assert len(found) == 480 and sum(r.prediction == r.code for r in found) > 450
    one = rows.where("code = 7")
    assert {r.prediction for r in models.boosted_classes(rows.where("code in (3, 7)"), one, ["key", "code"], "code", rounds=2).collect()} == {7}
