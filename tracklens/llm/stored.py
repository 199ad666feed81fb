"""Tables written to the shared folder of the session and read back, which also cuts their lineage."""

from __future__ import annotations

from pathlib import Path

from pyarrow.fs import FileSystem, SubTreeFileSystem
from pyspark.sql import DataFrame

from tracklens.session import fresh_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and return the written table."""
    path = fresh_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_folder(folder: str) -> SubTreeFileSystem:
    """A folder of shared storage, given as a URI or path, for reading and writing single files in tasks."""
    files, path = FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else Path(folder).absolute().as_uri())
    files.create_dir(path, recursive=True)
    return SubTreeFileSystem(path, files)
