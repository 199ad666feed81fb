"""Recommend developers for tickets from who developed similar ones.

Only what is known when planning counts: issue type, priority and labels.  A
multinomial logistic regression gives every developer's probability; tickets with
the same type, priority and labels share one profile, which is scored once.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE = ["issue_type", "priority", "labels"]


def fit_recommender(rows: DataFrame, regularisation: float = 0.01) -> PipelineModel:
    """Learn from ``rows (developer, issue_type, priority, labels)``; types and priorities may be null."""
    named = {"issue_type": "type_index", "priority": "priority_index"}
    stages = [
        StringIndexer(inputCol="developer", outputCol="label", stringOrderType="alphabetAsc", handleInvalid="skip"),
        StringIndexer(inputCols=list(named), outputCols=list(named.values()), stringOrderType="alphabetAsc", handleInvalid="keep"),
        OneHotEncoder(inputCols=list(named.values()), outputCols=["type_on", "priority_on"], dropLast=False),
        CountVectorizer(inputCol="known_labels", outputCol="labels_on", binary=True),
        VectorAssembler(inputCols=["type_on", "priority_on", "labels_on"], outputCol="features"),
        LogisticRegression(family="multinomial", regParam=regularisation, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(_with_labels(rows))


def _with_labels(tickets: DataFrame) -> DataFrame:
    """Labels with an entry that every ticket has, so that the vocabulary is never empty."""
    return tickets.withColumn("known_labels", F.concat(F.array(F.lit("")), F.coalesce("labels", F.array().cast("array<string>"))))


def rank_developers(model: PipelineModel, profiles: DataFrame, most: int = 3) -> DataFrame:
    """``rank, developer, score`` of the ``most`` likely developers for each row, beside its columns.

    Scores are probabilities, rounded down so that they never sum to more than
    one; equal ones rank by name.  Unseen types, priorities and labels are allowed.
    """
    developers = F.array(*[F.lit(d) for d in model.stages[0].labels])
    scored = PipelineModel(model.stages[1:]).transform(_with_labels(profiles))
    chances = F.transform(F.arrays_zip(vector_to_array("probability").alias("p"), developers.alias("d")), lambda x: F.struct(
        (-F.floor(x["p"] * 1e12) / 1e12).alias("minus"), x["d"].alias("developer")))
    best = F.slice(F.sort_array(chances), 1, most)
    return scored.select(*profiles.columns, F.posexplode(best).alias("at", "best")).select(
        *profiles.columns, (F.col("at") + 1).alias("rank"), F.col("best.developer").alias("developer"), (-F.col("best.minus")).alias("score"))


def recommend(model: PipelineModel, tickets: DataFrame, most: int = 3) -> DataFrame:
    """The ``most`` likely developers of each of ``tickets``, which have the profile's columns and any others."""
    profiled = tickets.withColumn("labels", F.array_sort(F.array_distinct(F.coalesce("labels", F.array().cast("array<string>")))))
    ranked = rank_developers(model, profiled.select(*PROFILE).distinct(), most)
    ranked = ranked.select(*[F.col(c).alias(f"_{c}") for c in PROFILE], "rank", "developer", "score")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PROFILE]
    return profiled.join(ranked, same).select(*tickets.columns, "rank", "developer", "score")


def first_choice_accuracy(model: PipelineModel, rows: DataFrame) -> float | None:
    """The share of ``rows`` whose developer is the first choice; none without rows."""
    actual = rows.withColumnRenamed("developer", "actual")
    return recommend(model, actual, 1).agg(F.avg((F.col("actual") == F.col("developer")).cast("double"))).first()[0]
