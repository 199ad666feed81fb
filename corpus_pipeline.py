"""From raw documents to packed training sequences, one stored table per stage.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the one
before it kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.decontaminate import cut_passages
from tracklens.llm.packing import pack_documents
from tracklens.llm.pii import learn_tagger, mask_personal_data
from tracklens.llm.quality import keep_good
from tracklens.llm.simhash import keep_one_of_each
from tracklens.llm.stored import stored
from tracklens.session import read_table


def _recounted(docs: DataFrame) -> DataFrame:
    """Make ``n_chars`` fit the changed texts, if the table has it."""
    if "n_chars" not in docs.columns:
        return docs
    kind = docs.schema["n_chars"].dataType
    return docs.withColumn("n_chars", F.coalesce(F.length("text").cast(kind), "n_chars"))


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the word rules or their language's perplexity band."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs, shingle_words=4, radius=4)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts."""
    return _recounted(cut_passages(docs, read_table(spark, tables_dir, "benchmark")))


def personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _recounted(mask_personal_data(docs, learn_tagger(docs)))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
