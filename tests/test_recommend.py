"""Developer recommendations on made-up tickets whose type and labels tell who develops them."""

from __future__ import annotations

import random

from pyspark.ml import PipelineModel

from tracklens.operators import recommend

ROWS = "key string, developer string, issue_type string, priority string, labels array<string>"


def _rows(spark, count, seed):
    rng, rows = random.Random(seed), []
    for i in range(count):
        kind, label = rng.choice(["Bug", "Story", None]), rng.choice(["ui", "db", "net"])
        who = {"ui": "ann", "db": "bob"}.get(label, "cem" if kind == "Bug" else "dot")
        rows.append((f"K{i}", who if rng.random() < 0.9 else "eve", kind, rng.choice(["High", None]), [label, "any"]))
    return spark.createDataFrame(rows, ROWS)


def test_recommendations_keep_their_promises(spark, tmp_path):
    train, test = _rows(spark, 600, 1), _rows(spark, 200, 2)
    model = recommend.fit_recommender(train)
    assert recommend.first_choice_accuracy(model, test) > 0.8
    tickets = spark.createDataFrame(
        [("p1", "Bug", None, ["db"]), ("p2", "Bug", None, ["db", "db"]), ("p3", "Epic", "Odd", ["new"]), ("p4", None, None, None)],
        "plan_id string, issue_type string, priority string, labels array<string>")
    model.write().save(str(tmp_path / "model"))
    rows = recommend.recommend(model, tickets).collect()
    again = recommend.recommend(PipelineModel.load(str(tmp_path / "model")), tickets).collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, again)) and len(rows) == 12
    by_plan = {p: sorted((r.rank, r.developer, r.score) for r in rows if r.plan_id == p) for p in ("p1", "p2", "p3", "p4")}
    assert by_plan["p1"] == by_plan["p2"] and by_plan["p1"][0][1] == "bob"
    for ranked in by_plan.values():
        scores = [s for *_, s in ranked]
        assert [r for r, *_ in ranked] == [1, 2, 3] and len({d for _, d, _ in ranked}) == 3
        assert scores == sorted(scores, reverse=True) and 0 <= min(scores) and sum(scores) <= 1


def test_a_single_developer_is_certain(spark):
    rows = spark.createDataFrame([("K1", "ann", "Bug", None, None), ("K2", "ann", None, None, [])], ROWS)
    found = recommend.recommend(recommend.fit_recommender(rows), rows.drop("developer")).collect()
    assert [(r.rank, r.developer, r.score) for r in found] == [(1, "ann", 1.0)] * 2
