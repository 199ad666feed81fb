"""Read files that hold one JSON array each, one element at a time.

The tracker's own dumps are gzipped arrays of any length.  A task reads its file
in pieces and hands out each element's text as soon as it is complete, so memory
follows the largest element, not the file; Spark then parses the elements.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_CHARACTERS = 4 << 20
_PART = re.compile(r'"(?:[^"\\]|\\.)*"|["{}\[\],]', re.DOTALL)


def array_elements(file, size: int = 1 << 20) -> Iterator[str]:
    """The text of every element of the array in ``file``, which has ``read``; white space around elements is left out."""
    held, at, first, depth, seen = "", 0, 0, 0, False
    while chunk := file.read(max(size, len(held))):
        held += chunk
        for part in _PART.finditer(held, at):
            mark = part[0]
            if mark == '"':  # a text that goes on in the next piece
                break
            at = part.end()
            if not depth and (seen or mark != "["):
                raise ValueError("the file is no single JSON array")
            if mark in ("[", "{"):
                depth += 1
                if depth == 1:
                    seen, first = True, at
            elif mark in ("]", "}"):
                depth -= 1
            if depth == 0 or depth == 1 and mark == ",":
                element = held[first:part.start()].strip()
                if element:
                    yield element
                first = at
        held, at, first = held[first:], at - first, 0
    if depth or held.strip():
        raise ValueError("the file ends within its array")


def _open(path: str):
    files, inner = FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
    return codecs.getreader("utf-8-sig")(files.open_input_stream(inner, compression="detect"))


def _paths(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("path")


def holds_array(spark: SparkSession, path: str) -> bool:
    """Whether the first thing in a file of ``path`` besides white space opens an array."""
    for row in _paths(spark, path).take(1):
        with _open(row.path) as file:
            while chunk := file.read(1 << 12):
                if chunk.strip():
                    return chunk.lstrip().startswith("[")
    return False


def read_json_arrays(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """One row per element of the arrays in the files of ``path``.

    A missing field and a JSON null both give null, as does an element that is
    no object; an empty array gives no rows.  A file that is cut off or is no
    array is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                held, size = [], 0
                with _open(name) as file:
                    for element in array_elements(file):
                        held.append(element)
                        size += len(element)
                        if size >= BATCH_CHARACTERS:
                            yield pa.RecordBatch.from_arrays([pa.array(held)], ["element"])
                            held, size = [], 0
                yield pa.RecordBatch.from_arrays([pa.array(held, pa.string())], ["element"])

    elements = _paths(spark, path).mapInArrow(run, "element string")
    return elements.select(F.from_json("element", schema).alias("record")).select("record.*")
