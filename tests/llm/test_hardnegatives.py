"""Hard negatives against scores of all pairs, and the intervals that spare most of them."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tracklens.llm import hardnegatives as hard


def _clustered(count, size, seed):
    """Vectors around a few centres, some of them equal, with labels that mostly follow the centres."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, size))
    which = rng.integers(0, 6, count)
    vectors = (centres[which] + rng.normal(size=(count, size)) * 0.7) / np.sqrt(size)
    vectors[::9] = vectors[0]
    labels = np.where(rng.random(count) < 0.2, rng.integers(0, 6, count), which)
    return vectors.astype(np.float32), labels


def _expected(rows, positives=5, negatives=5):
    rows = {i: (label, np.floor(np.array(v, dtype=np.float32).astype(float) * 256).astype(int)) for i, v, label in rows
            if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for anchor, (label, vector) in rows.items():
        if anchor % 10:
            continue
        scored = sorted((-int(sum(a * b for a, b in zip(vector, v))), i, own) for i, (own, v) in rows.items() if i != anchor)
        for top, positive, _ in [x for x in scored if x[2] == label][:positives]:
            below = [(s, i) for s, i, own in scored if own != label and 80 * -top <= 100 * -s <= 100 * -top][:negatives]
            out |= {(anchor, positive, rank, i, -top, -s) for rank, (s, i) in enumerate(below, 1)}
    return out


def test_intervals_hold_every_score():
    vectors, labels = _clustered(500, 128, 1)
    whole = np.floor(vectors * 256).astype(np.int64)
    turn, ids = hard.rotation(128), np.arange(500)
    held = hard.Vectors.joined([hard.Vectors.of(ids[:300], labels[:300], whole[:300], turn), hard.Vectors.of(ids[300:], labels[300:], whole[300:], turn)])
    anchors = hard.Anchors.of(ids[:40], labels[:40], whole[:40], turn)
    low, high = hard.score_intervals(anchors, held, slice(0, 500))
    scores = whole[:40] @ held.values.T
    assert (low <= scores).all() and (scores <= high).all()
    lengths = np.linalg.norm(whole[:40], axis=1)[:, None] * np.linalg.norm(held.values, axis=1)
    assert ((high - low) / lengths).mean() < 1


def test_negatives_equal_scores_of_all_pairs(spark, monkeypatch):
    vectors, labels = _clustered(420, 20, 2)
    rows = [(i, v, label) for i, (v, label) in enumerate(zip(vectors.tolist(), labels.tolist()))]
    rows += [(1000, None, 1), (1010, [None] * 20, 1), (1020, [math.nan] * 20, 2), (1030, [math.inf] * 20, 2), (1040, vectors[0].tolist(), None),
             (None, vectors[0].tolist(), 3), (1050, [0.0] * 20, 3), (1060, [], 3), (1070, vectors[3].tolist()[:5], 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("id", F.lit(1)).repartition(3)
    want = _expected(rows)
    assert len(want) > 200
    for share in (1 << 19, 50):
        monkeypatch.setattr(hard, "SHARE_ROWS", share)
        found = hard.hard_negatives(table.union(table.where("vec_id < 50")), F.col("vec_id") % 10 == 0)
        assert sorted(map(tuple, found.collect())) == sorted(want)
    assert hard.hard_negatives(table.where("false"), F.col("vec_id") % 10 == 0).count() == 0
