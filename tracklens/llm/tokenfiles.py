"""Store a tokenised corpus in compressed binary files, ordered by document, and read it back.

Ids are coded with one Huffman code made from their counts over the whole
corpus.  A file is a row of segments, each readable on its own::

    8 bytes   magic
    4 x int64 documents, ids, blocks, words of the bit string
    int64[]   document ids (the smallest int64 stands for null), ids per document, bit offset of every block of 1024 ids
    uint64[]  the bit string

The code lengths are in one more file.  Segments count once their writer's task has
reported them, so repeated tasks leave no trace in the corpus.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklens.llm.huffman import Code, code_lengths
from tracklens.llm.stored import open_folder, stored
from tracklens.llm.textscan import text_blocks
from tracklens.llm.tokens import encode_texts, load_tokenizer, read_tokenizer

MAGIC = b"TOKSEG01"
SEGMENT_IDS = 2 << 20
CODE_FILE = "code-lengths.bin"
_NO_ID = np.iinfo(np.int64).min


def token_counts(docs: DataFrame, tokenizer: str, end_id: int) -> np.ndarray:
    """How often each id occurs over all whole texts, the end id once per document."""
    content = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, total = load_tokenizer(content.value), np.zeros(end_id + 1, dtype=np.int64)
        for batch in batches:
            total[end_id] += len(batch)
            for block in text_blocks(batch.column(0)):
                own = words.count_block(block)
                short, total = sorted((own, total), key=len)
                total[:len(short)] += short
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    rows = docs.select("text").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(max((r["id"] for r in rows), default=0) + 1, dtype=np.int64)
    for r in rows:
        out[r["id"]] = r["n"]
    return out


def _segment(code: Code, docs: list[int | None], parts: list[np.ndarray]) -> bytes:
    ids = np.concatenate(parts)
    words, offsets = code.encode(ids)
    head = np.array([len(docs), len(ids), len(offsets), len(words)], dtype="<i8")
    names = np.array([_NO_ID if d is None else d for d in docs], dtype="<i8")
    sizes = np.array([len(p) for p in parts], dtype="<i8")
    return b"".join([MAGIC, *(a.tobytes() for a in (head, names, sizes, offsets.astype("<i8"), words.astype("<u8")))])


def _read_segment(data: bytes, code: Code) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, ids per document, and all token ids."""
    if data[:8] != MAGIC:
        raise ValueError("not a token segment")
    documents, count, blocks, words = np.frombuffer(data, "<i8", 4, 8).tolist()
    numbers = np.frombuffer(data, "<i8", 2 * documents + blocks, 40)
    bits = np.frombuffer(data, "<u8", words, 40 + numbers.nbytes)
    return numbers[:documents], numbers[documents:2 * documents], code.decode(bits, numbers[2 * documents:], count)


SEGMENTS = "part long, nth long, path string, at long, bytes long, ids long"


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str | None = None, end_id: int = 1) -> DataFrame:
    """Write the ids of every ``doc_id, text``, ``end_id`` last, in ascending ``doc_id`` order into ``folder``.

    Returns the written segments in order of ``part, nth``.  A null text is an empty one; null ids come first.
    """
    tokenizer = read_tokenizer(tokenizer_path)
    lengths = code_lengths(token_counts(docs, tokenizer, end_id))
    with open_folder(folder).open_output_stream(CODE_FILE) as out:
        out.write(lengths.tobytes())
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, lengths))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, code = load_tokenizer(shared.value[0]), Code(shared.value[1])
        path, part = f"{uuid.uuid4().hex}.tokens", TaskContext.get().partitionId()
        names, parts, held, at, rows = [], [], 0, 0, []
        with open_folder(folder).open_output_stream(path) as out:

            def flush() -> None:
                nonlocal names, parts, held, at
                data = _segment(code, names, parts)
                out.write(data)
                rows.append((part, len(rows), path, at, len(data), held))
                names, parts, held, at = [], [], 0, at + len(data)

            for batch in batches:
                own = batch.column(0).to_pylist()
                for row, ids in encode_texts(words, batch.column(1), end_id):
                    names.append(own[row])
                    parts.append(ids)
                    held += len(ids)
                    if held >= SEGMENT_IDS:
                        flush()
            if names:
                flush()
        columns = list(zip(*rows)) or [()] * 6
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["part", "nth", "path", "at", "bytes", "ids"])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(run, SEGMENTS), "token-segments")


def read_token_files(segments: DataFrame, folder: str) -> DataFrame:
    """Read segments back: one row per document with ``doc_id, start`` (ids of all documents before it), ``ids_crc32`` and ``ids``."""
    before = Window.orderBy("part", "nth").rowsBetween(Window.unboundedPreceding, -1)
    placed = segments.select("path", "at", "bytes", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, code = open_folder(folder), None
        for batch in batches:
            for path, at, size, start in zip(*(c.to_pylist() for c in batch.columns)):
                if code is None:
                    with files.open_input_stream(CODE_FILE) as f:
                        code = Code(np.frombuffer(f.read(), dtype=np.uint8))
                with files.open_input_file(path) as f:
                    f.seek(at)
                    names, sizes, ids = _read_segment(f.read(size), code)
                ends = np.concatenate(([0], np.cumsum(sizes)))
                ids = ids.astype("<u4", copy=False)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, mask=names == _NO_ID), pa.array(start + ends[:-1]), pa.array(sums, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view(np.int32)))],
                    ["doc_id", "start", "ids_crc32", "ids"],
                )

    count = max(1, segments.count())
    return placed.repartition(count, "path", "at").mapInArrow(run, "doc_id long, start long, ids_crc32 long, ids array<int>")
