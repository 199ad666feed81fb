"""Explaining a boosted tree model: Shapley attributions, split statistics and a background summary.

The fitted model's trees are read from its saved node table (``rawCount`` is
the number of training rows reaching a node, ``gain`` the loss reduction of
its split).  The trees are small and bounded by the model's size, so they are
shipped to the tasks with the closure; the rows to explain stay distributed
and each partition computes its attributions in one batch.

Attributions are path-dependent TreeSHAP (Lundberg et al., 2020): per tree,
exact Shapley values of the tree's expectation conditioned on the training
cover of each path.  They add up to the prediction minus the model's expected
output.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def node_table(spark: SparkSession, model_path: str) -> DataFrame:
    """One row per tree node of a saved tree-ensemble model."""
    data = spark.read.parquet(f"{model_path}/data")
    return data.select(
        "treeID",
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.rawCount").alias("cover"),
        F.col("nodeData.gain").alias("gain"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.try_element_at(F.col("nodeData.split.leftCategoriesOrThreshold"), F.lit(1)).alias("threshold"),
    )


def split_importance(nodes: DataFrame, feature_names: list[str]) -> DataFrame:
    """Per feature used in a split: number of splits, mean cover and mean gain of those splits."""
    names = F.create_map(*[x for i, n in enumerate(feature_names) for x in (F.lit(i), F.lit(n))])
    internal = nodes.where(F.col("left") >= 0)
    return internal.groupBy("feature").agg(
        F.count(F.lit(1)).alias("splits"), F.avg("cover").alias("mean_cover"), F.avg("gain").alias("mean_gain")
    ).select(F.element_at(names, F.col("feature")).alias("feature"), "splits", "mean_cover", "mean_gain")


def collect_trees(nodes: DataFrame, weights: list[float]) -> list[dict]:
    """The model's trees as arrays indexed by node id; their number and depth are set when fitting."""
    rows = nodes.collect()
    by_tree: dict[int, list] = {}
    for r in rows:
        by_tree.setdefault(r["treeID"], []).append(r)
    trees = []
    for tid in sorted(by_tree):
        rs = by_tree[tid]
        n = max(r["id"] for r in rs) + 1
        t = {k: np.zeros(n) for k in ("value", "cover", "threshold")}
        t.update({k: np.full(n, -1, dtype=np.int64) for k in ("left", "right", "feature")})
        for r in rs:
            i = r["id"]
            t["value"][i] = r["prediction"]
            t["cover"][i] = float(r["cover"])
            t["left"][i] = r["left"]
            t["right"][i] = r["right"]
            if r["left"] >= 0:
                t["feature"][i] = r["feature"]
                t["threshold"][i] = r["threshold"]
        t["weight"] = float(weights[tid])
        t["root"] = 0
        trees.append(t)
    return trees


def expected_value(t: dict, node: int | None = None) -> float:
    """Cover-weighted mean leaf value of one tree."""
    node = t["root"] if node is None else node
    if t["left"][node] < 0:
        return float(t["value"][node])
    left, right = t["left"][node], t["right"][node]
    total = t["cover"][left] + t["cover"][right]
    if total <= 0:
        return float(t["value"][node])
    return float((t["cover"][left] * expected_value(t, left) + t["cover"][right] * expected_value(t, right)) / total)


def _leaves(t: dict) -> list[tuple[float, dict[int, tuple[float, list[tuple[float, bool]]]]]]:
    """Each leaf's value and, per feature on its path, the share of cover that follows and the tests to pass."""
    out, open_nodes = [], [(t["root"], {})]
    while open_nodes:
        node, path = open_nodes.pop()
        if t["left"][node] < 0:
            out.append((float(t["value"][node]), path))
            continue
        feature, total = int(t["feature"][node]), t["cover"][t["left"][node]] + t["cover"][t["right"][node]]
        for child, is_left in ((t["left"][node], True), (t["right"][node], False)):
            share, tests = path.get(feature, (1.0, []))
            share *= t["cover"][child] / total if total > 0 else 0.5
            open_nodes.append((child, {**path, feature: (share, [*tests, (float(t["threshold"][node]), is_left)])}))
    return out


def tree_attributions(t: dict, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Path-dependent Shapley values (rows by features) and predictions of one tree for all rows of ``x``.

    A leaf pays its value if each of its features is either known and passes its
    tests, or unknown and follows by its share of cover.  A feature's part is
    therefore (passes - share) times the other features' product, averaged over
    all orders in which features become known; the product is expanded by the
    number of known features.
    """
    phi, prediction = np.zeros(x.shape), np.zeros(len(x))
    for value, path in _leaves(t):
        names = list(path)
        shares = [path[f][0] for f in names]
        passes = [np.all([(x[:, f] <= cut) == is_left for cut, is_left in path[f][1]], axis=0).astype(float) for f in names]
        prediction += value * np.prod(passes, axis=0) if names else value
        orders = math.factorial(len(names))
        for i, feature in enumerate(names):
            known = np.zeros((len(names), len(x)))
            known[0] = 1.0
            for j in range(len(names)):
                if j != i:
                    known[1:], known[0] = known[1:] * shares[j] + known[:-1] * passes[j], known[0] * shares[j]
            weights = [math.factorial(k) * math.factorial(len(names) - 1 - k) / orders for k in range(len(names))]
            phi[:, feature] += value * (passes[i] - shares[i]) * (weights @ known)
    return phi, prediction


def shap_values(rows: DataFrame, key: list[str], trees: list[dict], feature_names: list[str],
                features_col: str = "features") -> DataFrame:
    """One row per (key, feature): attribution, the model's expected output and the prediction.

    Runs in ``mapInPandas``: each partition explains its own rows against the
    (bounded) tree arrays shipped with the closure.
    """
    base = float(sum(t["weight"] * expected_value(t) for t in trees))
    n_feat = len(feature_names)
    names = list(feature_names)
    key_fields = [f for f in rows.schema.fields if f.name in key]
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in key_fields] +
                       ["feature string", "attribution double", "base_value double", "prediction double"])

    def explain(batches):
        for pdf in batches:
            x = np.array(pdf["_x"].tolist(), dtype=float).reshape(len(pdf), n_feat)
            phi, pred = np.zeros(x.shape), np.zeros(len(x))
            for t in trees:
                own, value = tree_attributions(t, x)
                phi += t["weight"] * own
                pred += t["weight"] * value
            out = pdf[key].loc[pdf.index.repeat(n_feat)].reset_index(drop=True)
            yield out.assign(feature=names * len(pdf), attribution=phi.ravel(), base_value=base, prediction=np.repeat(pred, n_feat))

    prepared = rows.select(*key, vector_to_array(F.col(features_col)).alias("_x"))
    return prepared.mapInPandas(explain, schema)


def shap_importance(shap: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` features with the largest mean absolute attribution (ties by name), ranked from 1."""
    from pyspark.sql import Window

    means = shap.groupBy("feature").agg(F.avg(F.abs("attribution")).alias("mean_abs"))
    w = Window.orderBy(F.col("mean_abs").desc(), F.col("feature").asc())
    return means.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def background_summary(rows: DataFrame, feature_names: list[str], k: int = 10, seed: int = 42) -> DataFrame:
    """``k`` k-means centres of the feature vectors, weighted by the rows nearest each.

    After the MLlib fit, Lloyd rounds run until the assignment is stable, so each
    reported centre is exactly the mean of its rows and every row is nearest its
    own centre.  Each round is one distributed aggregation over cached rows.
    """
    data = rows.select(vector_to_array("features").alias("_x")).cache()
    n = data.count()
    if n == 0:
        data.unpersist()
        return rows.sparkSession.createDataFrame([], "cluster int, feature string, center double, size bigint")
    model = KMeans(k=min(k, n), seed=seed, maxIter=100, tol=0.0, featuresCol="features").fit(rows)
    centres = [np.asarray(c, dtype=float) for c in model.clusterCenters()]
    dim = len(feature_names)

    def nearest_expr(cs):
        arrs = [F.array(*[F.lit(float(v)) for v in c]) for c in cs]
        dists = [F.aggregate(F.zip_with("_x", a, lambda p, q: (p - q) * (p - q)), F.lit(0.0), lambda s, v: s + v)
                 for a in arrs]
        best = F.lit(0)
        best_d = dists[0]
        for i in range(1, len(dists)):
            better = dists[i] < best_d
            best = F.when(better, F.lit(i)).otherwise(best)
            best_d = F.when(better, dists[i]).otherwise(best_d)
        return best

    sizes = {}
    while True:
        assigned = data.withColumn("_c", nearest_expr(centres))
        agg = assigned.groupBy("_c").agg(
            F.count(F.lit(1)).alias("n"),
            *[F.avg(F.col("_x")[j]).alias(f"m{j}") for j in range(dim)],
        ).collect()
        new = list(centres)
        sizes = {}
        for r in agg:
            new[r["_c"]] = np.array([r[f"m{j}"] for j in range(dim)], dtype=float)
            sizes[r["_c"]] = r["n"]
        moved = max(float(np.max(np.abs(a - b))) for a, b in zip(new, centres))
        centres = new
        # Means differ in their last digits with the order of summation, also when no row changes its centre.
        if moved <= 1e-9 * max(1.0, *(float(np.max(np.abs(c))) for c in centres)):
            break
    data.unpersist()
    out = [(i, feature_names[j], float(c[j]), int(sizes.get(i, 0))) for i, c in enumerate(centres)
           for j in range(dim)]
    return rows.sparkSession.createDataFrame(out, "cluster int, feature string, center double, size bigint")
