"""Exact nearest-neighbour votes against a brute-force scan on small made-up rows."""

from __future__ import annotations

import random

import pytest

from tracklens.operators.neighbours import brute_force_vote, knn_vote


def _rows(n, seed, prefix, dup_every=0):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        if dup_every and i % dup_every == 0:
            x = [1.0, 2.0, 0.0, 3.0]  # many identical vectors, as with repeated codes
        else:
            x = [float(rnd.randint(0, 4)), float(rnd.randint(0, 3)), rnd.random() * 5, float(rnd.randint(0, 1))]
        rows.append((f"{prefix}{i:04d}", rnd.randint(0, 5), x))
    return rows


def test_knn_matches_brute_force(spark):
    train = _rows(400, 1, "T", dup_every=3)
    test = _rows(60, 2, "Q") + [("Q-far", 1, [40.0, 40.0, 40.0, 40.0])]
    schema = "key string, label int, x array<double>"
    got = {(r.key, r.label): r.prediction
           for r in knn_vote(spark.createDataFrame(train, schema), spark.createDataFrame(test, schema)).collect()}
    assert got == brute_force_vote(train, test)


def test_knn_with_fewer_training_rows_than_k(spark):
    train = _rows(4, 3, "T")
    test = _rows(5, 4, "Q")
    schema = "key string, label int, x array<double>"
    got = {(r.key, r.label): r.prediction
           for r in knn_vote(spark.createDataFrame(train, schema), spark.createDataFrame(test, schema)).collect()}
    assert got == brute_force_vote(train, test)


def test_many_small_cells_find_the_same_neighbours(spark):
    """Cells of a few rows each, with values common enough that no axis halves them, and test rows that repeat."""
    train = _rows(600, 5, "T", dup_every=4)
    test = _rows(80, 6, "Q", dup_every=2) + [("Q-far", 1, [-9.0, 40.0, 0.5, 1.0])]
    schema = "key string, label int, x array<double>"
    votes = knn_vote(spark.createDataFrame(train, schema), spark.createDataFrame(test, schema), cell_rows=8).collect()
    assert len(votes) == len(test)
    assert {(r.key, r.label): r.prediction for r in votes} == brute_force_vote(train, test)
