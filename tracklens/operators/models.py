"""Models of development time and developer fit, with their metrics.

All learners are MLlib estimators or distributed gradient loops over cached
DataFrames; only fitted parameters and per-partition partial sums reach the
driver.  Features are named columns; the target and both durations are never
features.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, NaiveBayes, RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, GBTRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklens.functions.ranking import global_rank
from tracklens.operators.stats import exact_quantiles
from tracklens.session import materialize

TICKET_BASE = ["type_code", "priority_code", "n_components", "n_labels", "comments", "links", "cycling"]
DEVELOPER_BASE = ["type_code", "priority_code", "comments", "changes", "n_labels", "cycling", "days"]


# --------------------------------------------------------------------------- design matrices


def _slug(value: str) -> str:
    return re.sub(r"[^0-9A-Za-z]+", "_", value).strip("_").lower() or "blank"


def indicator_columns(vocab: dict[str, list[str]]) -> list[tuple[str, str, Column]]:
    """(column name, feature name, 0/1 expression) per vocabulary value.

    ``vocab`` maps an array column (``labels_on``) to its vocabulary values.
    """
    out = []
    for array_col, values in vocab.items():
        stem = array_col.replace("_on", "")
        for i, v in enumerate(values):
            out.append((f"{stem}_{i}_{_slug(v)}", f"{stem}={v}", F.array_contains(F.col(array_col), v).cast("double")))
    return out


def _indicators(array_col: str, values: list[str]) -> Column:
    """For each of ``values``, 1 if the array column holds it, else 0."""
    return F.transform(F.lit(values), lambda v: F.array_contains(array_col, v).cast("double"))


def design(df: DataFrame, base: list[str], vocab: dict[str, list[str]], fill: float) -> tuple[DataFrame, list[str]]:
    """Add a ``features`` vector of numeric columns (nulls as ``fill``) and 0/1 indicators; return the feature names.

    The indicators of one array column are a single expression over its
    vocabulary, so the plan does not gain a column per value.
    """
    parts = [F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(fill)) for c in base])]
    names = list(base)
    for array_col, values in vocab.items():
        if values:
            parts.append(_indicators(array_col, values))
            names += [f"{array_col.replace('_on', '')}={v}" for v in values]
    return df.withColumn("features", array_to_vector(F.concat(*parts))), names


# --------------------------------------------------------------------------- regression


def boosted_regressor(max_iter: int = 100, step: float = 0.25, depth: int = 2, seed: int = 42,
                      label: str = "hours", min_rows: int = 20) -> GBTRegressor:
    """Boosted regression trees with squared loss and a 0.3 column share per node.

    Every tree is fitted on all rows.  Shallow trees with at least ``min_rows``
    rows per leaf keep a 0.25 learning rate over 100 rounds from overfitting
    the noisy hours target.
    """
    return GBTRegressor(
        labelCol=label, featuresCol="features", maxIter=max_iter, stepSize=step, maxDepth=depth,
        featureSubsetStrategy="0.3", lossType="squared", seed=seed, minInstancesPerNode=min_rows,
    )


def predictions(model, test: DataFrame, key: list[str], actual: str = "hours") -> DataFrame:
    """``key``, actual and prediction columns of a fitted regressor on ``test``."""
    return model.transform(test).select(*key, F.col(actual).cast("double").alias("actual"),
                                        F.col("prediction").cast("double").alias("prediction"))


def regression_metrics(pred: DataFrame, rounded: bool = True) -> DataFrame:
    """n, RMSE, MAE and R² (about the test mean; null when the test set is constant).

    Predictions are rounded half to even first unless ``rounded`` is false.
    """
    p = F.bround("prediction", 0) if rounded else F.col("prediction")
    err = F.col("actual") - p
    agg = pred.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("_sse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg("actual").alias("_mean"),
        F.sum(F.col("actual") * F.col("actual")).alias("_ss"),
    )
    sst = F.col("_ss") - F.col("n") * F.col("_mean") * F.col("_mean")
    return agg.select(
        "n",
        F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"),
        "mae",
        F.when(sst > 1e-12, F.lit(1.0) - F.col("_sse") / sst).alias("r2"),
    )


def group_mean_predictions(train: DataFrame, test: DataFrame, by: str = "type_code", target: str = "hours",
                           key: str = "key") -> DataFrame:
    """Predict the training mean of rows with the same ``by`` value (null a group of its own), else the overall mean."""
    means = train.groupBy(F.col(by).alias("_g")).agg(F.avg(target).alias("_gm"))
    overall = train.agg(F.avg(target).alias("_om"))
    joined = test.join(means, test[by].eqNullSafe(means["_g"]), "left").join(F.broadcast(overall))
    return joined.select(key, F.col(target).cast("double").alias("actual"),
                         F.coalesce("_gm", "_om").cast("double").alias("prediction"))


def residual_ranking(pred: DataFrame, key: str = "key") -> DataFrame:
    """Test rows with absolute error, ranked ascending (ties by key) without a single-partition window."""
    with_err = pred.withColumn("abs_error", F.abs(F.col("actual") - F.col("prediction")))
    return global_rank(with_err, "abs_error", [key]).select(key, "actual", "prediction", "abs_error", "rank")


def indexed_classifier(estimator, train: DataFrame, label: str):
    """Fit a classifier on string-indexed labels; returns a model predicting the original label values."""
    indexer = StringIndexer(inputCol=label, outputCol="_label_idx", stringOrderType="alphabetAsc",
                            handleInvalid="keep").fit(train.withColumn(label, F.col(label).cast("string")))
    fitted = estimator.setLabelCol("_label_idx").setFeaturesCol("features").setPredictionCol("_pred_idx").fit(
        indexer.transform(train.withColumn(label, F.col(label).cast("string")))
    )
    back = IndexToString(inputCol="_pred_idx", outputCol="_pred_label", labels=indexer.labels)
    return PipelineModel(stages=[fitted, back])


def class_predictions(model, test: DataFrame, key: list[str], label: str, cast: str = "double") -> DataFrame:
    out = model.transform(test)
    return out.select(*key, F.col(label).cast(cast).alias("actual"),
                      F.col("_pred_label").cast(cast).alias("prediction"))


def naive_bayes() -> NaiveBayes:
    """Gaussian naive Bayes: independent normal features per class, training shares as priors."""
    return NaiveBayes(modelType="gaussian")


def random_forest(depth: int = 10, trees: int = 20, seed: int = 42) -> RandomForestClassifier:
    """A forest of classification trees; majority vote."""
    return RandomForestClassifier(maxDepth=depth, numTrees=trees, seed=seed)


# --------------------------------------------------------------------------- random Fourier features


def standardise(train: DataFrame, frames: list[DataFrame], cols: list[str]) -> list[DataFrame]:
    """Standardise ``cols`` with the training side's mean and deviation (nulls become 0 afterwards)."""
    stats = train.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
                      *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols]).first()
    out = []
    for df in frames:
        exprs = {}
        for c in cols:
            m = stats[f"m_{c}"] if stats[f"m_{c}"] is not None else 0.0
            s = stats[f"s_{c}"] or 1.0
            exprs[c] = F.coalesce((F.col(c).cast("double") - F.lit(m)) / F.lit(s), F.lit(0.0))
        out.append(df.withColumns(exprs))
    return out


def fourier_features(df: DataFrame, cols: list[str], gamma: float, dim: int = 100, seed: int = 42) -> DataFrame:
    """Random Fourier features of an RBF kernel ``exp(-gamma |x - y|^2)`` as a ``rff`` array column.

    The projection (``len(cols) x dim``) is drawn once from the seed and shipped
    with the task closure; each partition maps its rows in one numpy batch.
    """
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(len(cols), dim))
    b = rng.uniform(0.0, 2.0 * math.pi, size=dim)
    scale = math.sqrt(2.0 / dim)
    keep = [c for c in df.columns]
    schema = T.StructType(df.schema.fields + [T.StructField("rff", T.ArrayType(T.DoubleType()))])

    def mapper(batches):
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float)
            z = scale * np.cos(x @ w + b)
            pdf = pdf[keep].copy()
            pdf["rff"] = list(z)
            yield pdf

    return df.mapInPandas(mapper, schema)


def epsilon_regression(train: DataFrame, target: str, c: float = 1.0, epsilon: float = 0.2, passes: int = 30,
                       tolerance: float = 1e-3) -> tuple[np.ndarray, float]:
    """Linear epsilon-insensitive regression on the ``rff`` column by reweighted least squares.

    Minimises ``|w|^2 / 2 + C * sum(max(0, |r| - epsilon))`` with ``r = y - w.z - b``.
    The loss equals ``(|r - epsilon| + |r + epsilon|) / 2 - epsilon``, and each absolute
    value lies under a parabola that touches it at the present residual.  A pass
    sums the parabolas' normal equations, whose solution never raises the loss, and
    ends the search once the objective falls by less than ``tolerance`` of itself.
    Starts from the training median.  However many rows and partitions there are,
    the driver gets one row per cell of a matrix of the feature count squared.
    """
    middle = exact_quantiles(train, target, (0.5,)).first()
    first = train.select("rff").first()
    if first is None or middle is None or middle["q0"] is None:
        return np.zeros(0 if first is None else len(first["rff"])), 0.0
    dim = len(first["rff"])
    spread = train.agg(F.stddev_pop(F.col(target).cast("double"))).first()[0] or 1.0
    flat = spread / 1000  # residuals nearer to a kink than this count as this far, which bounds their weight
    solution = np.append(np.zeros(dim), float(middle["q0"]))
    best, kept = math.inf, solution
    ridge = np.diag(np.append(np.ones(dim), 0.0))

    def partial_sums(present: np.ndarray):
        def sums(batches):
            matrix, right, loss = np.zeros((dim + 1, dim + 1)), np.zeros(dim + 1), 0.0
            for rows in batches:
                if rows.empty:
                    continue
                z = np.column_stack([np.stack(rows["rff"].to_numpy()), np.ones(len(rows))])
                y = rows[target].to_numpy(dtype=float)
                r = y - z @ present
                above, below = (0.5 / np.maximum(np.abs(r - side), flat) for side in (epsilon, -epsilon))
                matrix += z.T @ (z * (above + below)[:, None])
                right += z.T @ (above * (y - epsilon) + below * (y + epsilon))
                loss += np.maximum(np.abs(r) - epsilon, 0.0).sum()
            values = np.concatenate([matrix.ravel(), right, [loss]])
            yield pd.DataFrame({"cell": np.arange(len(values)), "value": values})

        return sums

    for _ in range(passes):
        parts = train.select("rff", target).mapInPandas(partial_sums(solution), "cell bigint, value double")
        total = parts.groupBy("cell").agg(F.sum("value").alias("value")).toPandas().sort_values("cell")["value"].to_numpy()
        matrix, right, loss = total[: (dim + 1) ** 2].reshape(dim + 1, dim + 1), total[(dim + 1) ** 2 : -1], total[-1]
        objective = 0.5 * float(solution[:dim] @ solution[:dim]) + c * float(loss)
        if objective < best:
            gain, best, kept = best - objective, objective, solution
            if gain < tolerance * objective:
                break
        else:
            break
        solution = np.linalg.solve(ridge + c * matrix, c * right)
    return kept[:dim], float(kept[dim])


def kernel_predictions(df: DataFrame, w: np.ndarray, b: float, key: list[str], actual: str) -> DataFrame:
    """Predictions ``w . rff + b`` as a JVM-side expression over the array column."""
    wl = F.array(*[F.lit(float(x)) for x in w])
    dot = F.aggregate(F.zip_with("rff", wl, lambda a, c: a * c), F.lit(0.0), lambda acc, x: acc + x)
    return df.select(*key, F.col(actual).cast("double").alias("actual"), (dot + F.lit(b)).alias("prediction"))


SMOOTHED = 0.25  # how much of the hinge loss next to its kink is a parabola


def one_vs_rest_machines(train: DataFrame, label: str, c: float, passes: int = 100, tolerance: float = 1e-5
                         ) -> tuple[np.ndarray, np.ndarray]:
    """Linear support-vector machines on the ``rff`` column, one per class against all others: classes and weights.

    Each minimises ``|w|^2 / 2 + C * sum(max(0, 1 - y (w.z + b)))``; its row of weights ends with ``b``.  All
    machines take their L-BFGS steps together, so the rows are read once per step, not once per step and class.
    The loss is rounded off over ``SMOOTHED`` at its kink, where steps would otherwise get stuck.
    A machine is done when a step gains less than ``tolerance`` of its objective.
    """
    classes = np.array(sorted(r[0] for r in train.select(label).distinct().collect()))
    dim = len(train.select("rff").first()["rff"])

    def partial_sums(weights: np.ndarray):
        def sums(batches):
            slopes, losses = np.zeros(weights.shape), np.zeros(len(weights))
            for rows in batches:
                own_class = np.searchsorted(classes, rows.column(0).to_numpy())
                values = rows.column(1).flatten().to_numpy().reshape(-1, dim)
                for at in range(0, len(values), 1024):
                    z = np.column_stack([values[at:at + 1024], np.ones(len(values[at:at + 1024]))])
                    own = np.arange(len(z)), own_class[at:at + 1024]
                    side = np.ones((len(z), len(weights)))
                    side[own] = -1.0
                    short = np.maximum(1.0 + side * (z @ weights.T), 0.0)
                    bend = np.minimum(short / SMOOTHED, 1.0)
                    losses += (bend * (short - bend * SMOOTHED / 2)).sum(axis=0)
                    slopes += (side * bend).T @ z
            values = np.column_stack([slopes, losses]).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["cell", "value"])

        return sums

    def objective(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every machine's objective and its slope."""
        parts = train.select(label, "rff").mapInArrow(partial_sums(weights), "cell long, value double")
        total = parts.groupBy("cell").agg(F.sum("value").alias("value")).toPandas().sort_values("cell")["value"].to_numpy()
        total = total.reshape(len(classes), dim + 2)
        plain = weights * np.append(np.ones(dim), 0.0)
        return 0.5 * (plain * plain).sum(axis=1) + c * total[:, -1], plain + c * total[:, :-1]

    def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a * b).sum(axis=1, keepdims=True)

    weights = np.zeros((len(classes), dim + 1))
    value, slope = objective(weights)
    step, active = np.ones((len(classes), 1)), np.ones(len(classes), dtype=bool)
    course, scale = -slope / np.maximum(np.sqrt(dot(slope, slope)), 1e-300), np.zeros((len(classes), 1))
    past: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for _ in range(passes):
        tried = weights + step * course * active[:, None]
        new_value, new_slope = objective(tried)
        better = active & (new_value <= value + 1e-4 * (step * dot(slope, course))[:, 0])
        moved, bent = ((tried - weights) * better[:, None], (new_slope - slope) * better[:, None])
        curve = dot(moved, bent)
        useful = curve > 1e-12 * dot(bent, bent)
        past = [*past[-9:], (moved, bent, np.where(useful, 1 / np.where(useful, curve, 1), 0))]
        scale = np.where(useful, curve / np.where(useful, dot(bent, bent), 1), scale)
        active &= ~(better & (value - new_value < tolerance * value)) & (better | (step[:, 0] > 1e-6))
        weights, slope = (np.where(better[:, None], new, old) for new, old in ((tried, weights), (new_slope, slope)))
        value = np.where(better, new_value, value)
        if not active.any():
            break
        towards, shares = slope, []
        for s, y, r in reversed(past):
            shares.append(r * dot(s, towards))
            towards = towards - shares[-1] * y
        towards = towards * np.where(scale > 0, scale, 1 / np.maximum(np.sqrt(dot(slope, slope)), 1e-300))
        for (s, y, r), share in zip(past, reversed(shares)):
            towards = towards + s * (share - r * dot(y, towards))
        # A machine whose step failed tries a shorter one the same way.
        course = np.where(better[:, None], -towards, course)
        step = np.where(better[:, None], 1.0, step / 4)
    return classes, weights


def machine_predictions(df: DataFrame, key: list[str], classes: np.ndarray, weights: np.ndarray) -> DataFrame:
    """``key`` columns and the class whose machine gives a row's ``rff`` the highest value."""
    def choose(batches):
        for rows in batches:
            best = [int(np.argmax(weights[:, :-1] @ z + weights[:, -1])) for z in rows["rff"]]
            yield rows[key].assign(prediction=classes[best])

    kinds = dict(df.dtypes)
    return df.select(*key, "rff").mapInPandas(choose, ", ".join(f"{k} {kinds[k]}" for k in key) + ", prediction int")


def boosted_classes(train: DataFrame, test: DataFrame, key: list[str], label: str, step: float = 0.05, rounds: int = 20,
                    depth: int = 5, seed: int = 42) -> DataFrame:
    """``key`` columns of ``test`` and the class that multi-class boosted trees predict.

    Every tree tells all classes apart, so the work grows with the rows, not with
    rows times classes.  Rows that a tree gets wrong weigh more in the next one,
    and trees vote by their weighted accuracy (multi-class AdaBoost, "SAMME").
    """
    indexer = StringIndexer(inputCol="_name", outputCol="_class", stringOrderType="alphabetAsc").fit(
        train.select(F.col(label).cast("string").alias("_name")))
    classes = len(indexer.labels)
    learner = DecisionTreeClassifier(labelCol="_class", featuresCol="features", weightCol="_weight", maxDepth=depth, seed=seed,
                                     rawPredictionCol="", probabilityCol="")
    rows = materialize(indexer.transform(train.select("features", F.col(label).cast("string").alias("_name"))).select(
        "features", "_class", F.lit(1.0).alias("_weight")))
    voted = test
    votes = []
    for i in range(rounds):
        tree = learner.fit(rows).setPredictionCol(f"_tree{i}")
        missed = (F.col(f"_tree{i}") != F.col("_class")).cast("double")
        judged = tree.transform(rows)
        total = judged.agg(F.sum(F.col("_weight") * missed).alias("missed"), F.sum("_weight").alias("all")).first()
        error = max(total["missed"] / total["all"], 1e-10)
        vote = step * (math.log((1 - error) / error) + math.log(classes - 1)) if error < 1 else 0.0
        if votes and vote <= 0:
            break  # no better than chance
        voted = tree.transform(voted)
        votes.append(F.struct(F.col(f"_tree{i}").alias("of"), F.lit(max(vote, 1e-10)).alias("vote")))
        if vote <= 0 or not total["missed"]:
            break
        if i + 1 < rounds:
            weight = F.col("_weight") * F.exp(vote * missed) * (total["all"] / (total["all"] + math.expm1(vote) * total["missed"]))
            rows = materialize(judged.select("features", "_class", weight.alias("_weight")))
    ballots = F.array(*votes)
    won = F.transform("_votes", lambda own: F.struct(
        F.aggregate("_votes", F.lit(0.0), lambda sum_, other: sum_ + F.when(other["of"] == own["of"], other["vote"]).otherwise(0.0)).alias("votes"),
        (-own["of"]).alias("minus")))
    named = voted.select(*key, ballots.alias("_votes")).withColumn("_class", -F.array_max(won)["minus"])
    return IndexToString(inputCol="_class", outputCol="prediction", labels=indexer.labels).transform(named).select(
        *key, F.col("prediction").cast(train.schema[label].dataType).alias("prediction"))


# --------------------------------------------------------------------------- early stopping and cross-validation


def best_round(errors: list[float], patience: int) -> tuple[int, int]:
    """(rounds used, best round) of a patience rule over per-round validation errors (1-based)."""
    best, best_at, used = math.inf, 0, 0
    for i, e in enumerate(errors, start=1):
        used = i
        if e < best:
            best, best_at = e, i
        elif i - best_at >= patience:
            break
    return used, best_at


def per_round_rmse(model: GBTRegressionModel, df: DataFrame) -> list[float]:
    """Test RMSE after each boosting round (squared loss is reported as mean squared error)."""
    return [math.sqrt(max(x, 0.0)) for x in model.evaluateEachIteration(df, "squared")]


def boost_until_worse(train: DataFrame, valid: DataFrame, patience: int, max_rounds: int, step: float, seed: int
                      ) -> tuple[GBTRegressionModel, list[float]]:
    """A boosted model with enough rounds for the patience rule to end, and its validation RMSE per round.

    MLlib cannot resume a fit, so the number of rounds doubles until ``patience``
    of them bring no better error.  A longer fit begins with the trees of the
    shorter one, so the outcome is that of one fit of ``max_rounds``, at no more
    than about four times the rounds that the rule needs.
    """
    rounds = min(2 * patience, max_rounds)
    while True:
        model = boosted_regressor(max_iter=rounds, step=step, seed=seed).fit(train)
        errors = per_round_rmse(model, valid)
        used, best = best_round(errors, patience)
        if used - best >= patience or rounds == max_rounds:
            return model, errors
        rounds = min(2 * rounds, max_rounds)


# --------------------------------------------------------------------------- classification reports


def confusion_matrix(pred: DataFrame, actual: str = "actual", predicted: str = "prediction") -> DataFrame:
    """Counts per (actual, predicted) and their share of the actual class."""
    cells = pred.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("count")
    )
    per_class = cells.groupBy("actual").agg(F.sum("count").alias("_n"))
    return cells.join(per_class, "actual").select(
        "actual", "predicted", "count", (F.col("count") / F.col("_n")).alias("share")
    )


def classification_report(cells: DataFrame) -> DataFrame:
    """Per class precision, recall, F1 and support; plus accuracy, macro and weighted averages.

    Built from the confusion cells, whose size is bounded by classes squared.
    """
    correct = cells.where(F.col("actual") == F.col("predicted")).groupBy(F.col("actual").alias("label")).agg(
        F.sum("count").alias("_tp"))
    support = cells.groupBy(F.col("actual").alias("label")).agg(F.sum("count").alias("support"))
    predicted = cells.groupBy(F.col("predicted").alias("label")).agg(F.sum("count").alias("_pp"))
    labels = support.select("label").union(predicted.select("label")).distinct()
    per = (labels.join(correct, "label", "left").join(support, "label", "left").join(predicted, "label", "left")
           .fillna(0, ["_tp", "support", "_pp"]))
    precision = F.when(F.col("_pp") > 0, F.col("_tp") / F.col("_pp")).otherwise(0.0)
    recall = F.when(F.col("support") > 0, F.col("_tp") / F.col("support")).otherwise(0.0)
    per = per.withColumns({"precision": precision, "recall": recall})
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    per = per.withColumn("f1", f1).select(F.col("label").cast("string").alias("label"), "precision", "recall", "f1",
                                          F.col("support").cast("bigint").alias("support"), "_tp")
    totals = per.agg(F.sum("_tp").alias("_c"), F.sum("support").alias("_s"),
                     F.avg("precision").alias("_mp"), F.avg("recall").alias("_mr"), F.avg("f1").alias("_mf"),
                     F.sum(F.col("precision") * F.col("support")).alias("_wp"),
                     F.sum(F.col("recall") * F.col("support")).alias("_wr"),
                     F.sum(F.col("f1") * F.col("support")).alias("_wf"))
    acc = F.col("_c") / F.col("_s")

    def row(label: str, p: Column, r: Column, f: Column) -> Column:
        return F.struct(F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        F.col("_s").cast("bigint").alias("support"))

    s = F.col("_s")
    extra = totals.select(F.explode(F.array(
        row("accuracy", acc, acc, acc),
        row("macro avg", F.col("_mp"), F.col("_mr"), F.col("_mf")),
        row("weighted avg", F.col("_wp") / s, F.col("_wr") / s, F.col("_wf") / s),
    )).alias("r")).select("r.*").where(F.col("support") > 0)
    return per.drop("_tp").unionByName(extra)

