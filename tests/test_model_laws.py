"""What the trained models promise, measured on held-out rows."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.linalg import Vectors

from tracklens.operators import models


def _objective(z, y, w, b, c=1.0, epsilon=0.2):
    return 0.5 * w @ w + c * np.maximum(np.abs(y - z @ w - b) - epsilon, 0).sum()


def test_epsilon_regression_finds_the_least_objective(spark):
    rng = np.random.default_rng(3)
    z = rng.normal(size=(300, 3))
    y = z @ [4.0, -2.0, 0.0] + 7 + rng.normal(size=300) * 0.5
    y[:30] += 60  # outliers, which a squared loss would follow
    table = spark.createDataFrame([(row.tolist(), float(v)) for row, v in zip(z, y)], "rff array<double>, hours double")
    w, b = models.epsilon_regression(table, "hours")
    found = _objective(z, y, w, b)
    steps = (rng.normal(size=4) * size for size in (0.01, 0.1, 1.0) for _ in range(500))
    assert found <= 1.002 * min(_objective(z, y, w + step[:3], b + step[3]) for step in steps)
    assert abs(b - 7) < 0.3 and np.abs(w - [4, -2, 0]).max() < 0.3


def test_epsilon_regression_of_no_rows_and_of_one_value(spark):
    table = spark.createDataFrame([([1.0, 2.0], 5.0), ([3.0, 0.0], 5.0)], "rff array<double>, hours double")
    assert models.epsilon_regression(table.where("false"), "hours")[1] == 0.0
    w, b = models.epsilon_regression(table, "hours")
    assert np.allclose(w, 0) and b == 5.0


def test_boosting_stops_where_one_long_fit_would(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(-2, 2, size=(400, 2))
    y = np.sign(x[:, 0]) * 3 + rng.normal(size=400)
    rows = [(Vectors.dense(row), float(v)) for row, v in zip(x, y)]
    train, valid = (spark.createDataFrame(part, ["features", "hours"]).cache() for part in (rows[:300], rows[300:]))
    model, errors = models.boost_until_worse(train, valid, patience=4, max_rounds=48, step=0.3, seed=1)
    whole = models.per_round_rmse(models.boosted_regressor(max_iter=48, step=0.3, seed=1).fit(train), valid)
    used, best = models.best_round(errors, 4)
    assert (used, best) == models.best_round(whole, 4) and used == best + 4
    assert np.allclose(errors, whole[: len(errors)]) and model.getNumTrees == len(errors) < 48
    assert len(errors) <= max(8, 2 * used)


def test_boosting_uses_all_rounds_while_they_help(spark):
    rows = [(Vectors.dense([float(i)]), float(i)) for i in range(100)]
    table = spark.createDataFrame(rows, ["features", "hours"]).cache()
    _, errors = models.boost_until_worse(table, table, patience=2, max_rounds=6, step=0.05, seed=1)
    assert models.best_round(errors, 2) == (6, 6)
