"""Feature jobs: training rows, cleaning, encodings, splits and dataset variants.

Timelines end at 2020-01-01.  Label and component rules come from the
``value_rules`` caller table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklens.operators import features
from tracklens.session import fresh_dir, job_dir
from tracklens.sources.tables import store
from tracklens.sources.tracker import Tracker

IV_TO = dt.datetime(2020, 1, 1)


def ticket_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration-model training rows: resolved issues by component and label, with development time."""
    t = Tracker(spark, tables_dir)
    return features.ticket_features(t.issues, t.timelines(IV_TO), t.comments, t.links("PRJ-"))


def developer_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Developer-model training rows: issue, active developer and label with that developer's activity."""
    t = Tracker(spark, tables_dir)
    return features.developer_features(t.issues, t.timelines(IV_TO), t.accounts, t.comments, t.touches())


def cleaned_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket training rows with label rules applied (omitted labels dropped, variants merged)."""
    rules = features.value_rules_of(Tracker(spark, tables_dir).value_rules, "label")
    rows = features.merge_and_omit(ticket_training_rows(spark, tables_dir), "label", rules)
    return rows.select("key", "component", "label", "hours")


def ordinal_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket training rows with fixed priority and type codes."""
    rows = ticket_training_rows(spark, tables_dir)
    rows = features.ordinal_encode(rows, "priority", features.PRIORITY_CODES, "priority_code")
    rows = features.ordinal_encode(rows, "issue_type", features.TYPE_CODES, "type_code")
    return rows.select("key", "component", "label", "priority_code", "type_code")


def developer_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense alphabetical codes of the developers in the developer training rows."""
    return features.enumerate_values(developer_training_rows(spark, tables_dir), "developer")


def _clean_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules = Tracker(spark, tables_dir).value_rules
    rows = features.merge_and_omit(ticket_training_rows(spark, tables_dir), "label",
                                   features.value_rules_of(rules, "label"))
    return features.merge_and_omit(rows, "component", features.value_rules_of(rules, "component"))


def indicator_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and component values seen in at least 50 cleaned training rows."""
    clean = _clean_tickets(spark, tables_dir)
    labels = features.one_hot_min_support(clean, "label").select(F.lit("label").alias("feature"), "value", "support")
    comps = features.one_hot_min_support(clean, "component").select(
        F.lit("component").alias("feature"), "value", "support"
    )
    return labels.unionByName(comps)


def encoded_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One encoded training row per ticket."""
    t = Tracker(spark, tables_dir)
    return features.encode_tickets(ticket_training_rows(spark, tables_dir), t.value_rules)


def stored_encoded_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoded tickets written once to the job folder, so model fits read a short lineage."""
    return store(encoded_tickets(spark, tables_dir), f"{job_dir(spark, 'training')}/encoded_tickets")


def frequent_developer_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(issue, developer) rows of developers with more than 200 such rows."""
    t = Tracker(spark, tables_dir)
    pairs = features.collapse_developer_rows(developer_training_rows(spark, tables_dir), t.value_rules)
    return features.frequent_classes(pairs, "developer").select("key", "developer", "class_rows")


def encoded_developers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One encoded row per (issue, frequent developer)."""
    t = Tracker(spark, tables_dir)
    return features.encode_developers(developer_training_rows(spark, tables_dir), t.value_rules)


def stored_encoded_developers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store(encoded_developers(spark, tables_dir), f"{job_dir(spark, 'training')}/encoded_developers")


def training_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sets per development-time cap, with and without planning-time-unknown columns."""
    return features.dataset_variants(encoded_tickets(spark, tables_dir)).select(
        "variant", "full", "key", "days", "hours", "comments", "cycling"
    )


def feature_csv_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ticket training rows as CSV with a header and read them back with the same types."""
    cols = ["key", "issue_type", "priority", "component", "label", "hours", "days"]
    rows = ticket_training_rows(spark, tables_dir).select(*cols)
    path = out_dir or fresh_dir(spark, "feature_csv")
    write_csv(rows, path)
    return read_csv(spark, path, rows.schema)


# Marker for null in feature CSV files, so that empty text reads back as empty text.
CSV_NULL = "\\N"


def _csv_options(io):
    return (io.option("header", True).option("escape", '"').option("nullValue", CSV_NULL)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header that reads back unchanged.

    Quotes are doubled inside quoted fields (commas, quotes and new lines
    survive), spaces at either end of a value are kept, empty text is written
    as ``""`` and null as ``\\N``.
    """
    _csv_options(df.write.mode("error")).option("emptyValue", '""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` with the given column types."""
    return _csv_options(spark.read.schema(schema)).option("multiLine", True).csv(path)


def ticket_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deterministic train/test split of encoded tickets, about a fifth for testing."""
    return features.holdout_split(encoded_tickets(spark, tables_dir).select("key")).select("key", "split")


def developer_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stratified train/test split of developer rows that keeps each developer's share."""
    rows = encoded_developers(spark, tables_dir).select("key", "developer_code")
    return features.stratified_split(rows, "developer_code", ["key"]).select("key", "developer_code", "split")
