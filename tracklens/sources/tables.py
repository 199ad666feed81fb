"""Stored tables with versions.

Every run writes its tables into a folder of its own and then adds one small
version file that names them.  Readers follow the newest version file, so a
stopped run changes nothing, tables that belong together change at once, and
results of earlier runs stay readable until someone deletes them.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


class VersionConflict(RuntimeError):
    """Another run stored a newer version in the meantime."""


@dataclass
class Version:
    """The tables of one stored version; number 0 stands for none."""

    number: int = 0
    tables: dict[str, DataFrame] = field(default_factory=dict)


def _folder(spark: SparkSession, path: str):
    """The file system of ``path`` and a function that makes its paths."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return hadoop(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop


def _newest(spark: SparkSession, path: str) -> int:
    files, at = _folder(spark, path)
    versions = at(f"{path}/versions")
    if not files.exists(versions):
        return 0
    names = [status.getPath().getName() for status in files.listStatus(versions)]
    return max((int(name) for name in names if name.isdigit()), default=0)


def _read(spark: SparkSession, folder: str, schema: StructType, partition_by: list[str]) -> DataFrame:
    """A written table in its own column order and types; partitioned text columns are decoded."""
    coded = {f.name for f in schema if f.name in partition_by and isinstance(f.dataType, StringType)}
    stored = StructType([StructField(_coded(f.name), f.dataType) if f.name in coded else f for f in schema])
    columns: list[Column] = [F.expr(f"substring(`{_coded(f.name)}`, 2)").alias(f.name) if f.name in coded else F.col(f"`{f.name}`") for f in schema]
    return spark.read.schema(stored).parquet(folder).select(*columns)


def _coded(name: str) -> str:
    return f"{name}_is"


def _write(df: DataFrame, folder: str, partition_by: list[str]) -> None:
    """Write ``df``; folder names cannot tell empty text from null, so partitioned text gets a mark in front."""
    texts = [f.name for f in df.schema if f.name in partition_by and isinstance(f.dataType, StringType)]
    for name in texts:
        df = df.withColumn(name, F.concat(F.lit("="), F.col(name))).withColumnRenamed(name, _coded(name))
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*(_coded(c) if c in texts else c for c in partition_by))
    writer.parquet(folder)


def publish(spark: SparkSession, path: str, tables: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None,
            after: int | None = None) -> Version:
    """Store ``tables`` as the new current version of ``path`` and return them as stored.

    ``after`` is the version that the tables were made from; if another run has
    stored one since, nothing becomes current and ``VersionConflict`` is raised.
    """
    run, entries = f"run-{uuid.uuid4().hex}", {}
    for name, df in tables.items():
        parts = (partition_by or {}).get(name, [])
        _write(df, f"{path}/{run}/{name}", parts)
        entries[name] = {"schema": json.loads(df.schema.json()), "partition_by": parts}
    files, at = _folder(spark, path)
    draft = at(f"{path}/versions/.{run}")
    out = files.create(draft, False)
    out.write(bytearray(json.dumps({"run": run, "tables": entries}).encode()))
    out.close()
    while True:
        number = (_newest(spark, path) if after is None else after) + 1
        final = at(f"{path}/versions/{number:012d}")
        if not files.exists(final) and files.rename(draft, final):
            return current(spark, path, number)
        if after is not None:
            raise VersionConflict(f"version {number} of {path} exists")


def current(spark: SparkSession, path: str, number: int | None = None) -> Version:
    """The newest version stored at ``path``, or the given one; without any, a version 0 without tables."""
    number = _newest(spark, path) if number is None else number
    if not number:
        return Version()
    text = spark.read.text(f"{path}/versions/{number:012d}", wholetext=True).first()[0]
    entry = json.loads(text)
    return Version(number, {
        name: _read(spark, f"{path}/{entry['run']}/{name}", StructType.fromJson(table["schema"]), table["partition_by"])
        for name, table in entry["tables"].items()})


def store(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store one table as the new current version of ``path`` and return it as stored."""
    return publish(df.sparkSession, path, {"table": df}, {"table": partition_by or []}).tables["table"]
