"""Session-level helpers: reading tracker tables and locating shared storage.

Jobs that store tables (timelines, reports, models) write under the folder the
cluster names in ``spark.checkpoint.dir``, which must be shared storage on a
real cluster.  Only a local session without that setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a new temporary folder, which is
    also registered as its checkpoint directory.  A cluster session without
    it is an error: a machine-local folder would not survive losing a node.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(base)
        return base.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stored jobs")
    base = tempfile.mkdtemp(prefix="tracklens-")
    spark.conf.set("spark.checkpoint.dir", base)
    spark.sparkContext.setCheckpointDir(base)
    return base


def job_dir(spark: SparkSession, job: str) -> str:
    """A stable folder for one job's stored tables; a rerun replaces what is there."""
    return f"{shared_dir(spark)}/tracklens/{job}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of a job (for outputs that are read back)."""
    return f"{shared_dir(spark)}/tracklens/{job}/run-{uuid.uuid4().hex}"


def pass_fewer_rows(spark: SparkSession, most: int = 1000) -> None:
    """Let Spark hand Python tasks at most ``most`` rows at once, for jobs that pass rows with whole texts.

    The session keeps this setting, as results are computed only when the caller
    reads them; a smaller limit stays.
    """
    limit = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(limit)) <= most:
        spark.conf.set(limit, most)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a new Parquet table in the shared folder, and return that table.

    Used where one intermediate feeds several branches of a plan, which would
    otherwise each recompute it from the raw dumps.  Each branch reads only the
    columns that it needs.
    """
    path = fresh_dir(df.sparkSession, "intermediate")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
