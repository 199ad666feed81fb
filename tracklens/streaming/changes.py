"""Continuous ingest of change history with Structured Streaming.

Landed change-history files are read as a file stream with an explicit schema.
Histories are deduplicated by id across the whole stream (state kept on disk and
in the checkpoint, so a repeat is dropped however late it arrives), unnested into one
row per changed field, and appended to a Parquet table partitioned by year and
month.  The file sink and the checkpoint together make each micro-batch
exactly-once: stopping and restarting at any point neither loses nor doubles
rows, and a restart with no new files adds nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.functions.times import utc_time
from tracklens.sources.dumps import CHANGE_SCHEMA

# Every history id seen stays in the state, so it is kept in RocksDB and not on the heap.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

STREAM_COLUMNS = ["history_id", "item_pos", "issue_id", "issue_key", "author", "changed_at", "year", "month",
                  "field", "from_value", "from_string", "to_value", "to_string"]


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB; they keep that setting afterwards."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def change_stream(spark: SparkSession, source: str, fmt: str = "parquet", max_files: int | None = None,
                  name_filter: str | None = None) -> DataFrame:
    """A stream of raw change-history records arriving as files in the folder ``source``.

    ``name_filter`` (a glob such as ``change_events*.parquet``) keeps only
    matching file names when the landing folder also holds other dumps.
    """
    reader = spark.readStream.schema(CHANGE_SCHEMA)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.format(fmt).load(source)


def normalise_stream(raw: DataFrame) -> DataFrame:
    """Deduplicate histories over the whole stream and unnest them into one row per changed field."""
    unique = raw.dropDuplicates(["history_id"])
    rows = unique.select(
        "history_id", "issue_id", "issue_key", F.col("author.key").alias("author"),
        utc_time("created").alias("changed_at"), F.posexplode("items").alias("item_pos", "it"),
    )
    return rows.select(
        "history_id", F.col("item_pos").cast("int").alias("item_pos"), "issue_id", "issue_key", "author",
        "changed_at", F.year("changed_at").alias("year"), F.month("changed_at").alias("month"),
        F.col("it.field").alias("field"), F.col("it.from").alias("from_value"),
        F.col("it.fromString").alias("from_string"), F.col("it.to").alias("to_value"),
        F.col("it.toString").alias("to_string"),
    )


def run_change_ingest(spark: SparkSession, source: str, target: str, checkpoint: str, fmt: str = "parquet",
                      max_files: int | None = None, name_filter: str | None = None) -> None:
    """Process every file that has arrived under ``source`` and stop (``availableNow``).

    Scheduling this job (or running it with a processing-time trigger) keeps
    ``target`` current; its progress lives in ``checkpoint``.
    """
    stream = normalise_stream(change_stream(spark, source, fmt, max_files, name_filter))
    with state_on_disk(spark):
        query = (
            stream.writeStream.format("parquet")
            .option("checkpointLocation", checkpoint)
            .partitionBy("year", "month")
            .outputMode("append")
            .trigger(availableNow=True)
            .start(target)
        )
    query.awaitTermination()


def read_change_table(spark: SparkSession, target: str) -> DataFrame:
    """The committed rows of the streamed change table, in the stream's column order."""
    back = spark.read.parquet(target)
    return back.select(*[F.col(c) for c in STREAM_COLUMNS]).withColumns(
        {"year": F.col("year").cast("int"), "month": F.col("month").cast("int")}
    )
