"""Pack tokenised documents into training sequences of one length with little padding.

Only the number of pieces of each length matters for the plan, so packing works
on that histogram (one entry per possible length, whatever the corpus size):
lengths are placed longest first, each time into the emptiest open packing
patterns, whose counts are updated.  The pieces then find their places by their
rank among the pieces of their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklens.llm.stored import stored
from tracklens.llm.tokens import encode_texts, load_tokenizer, read_tokenizer

RANK_BUCKETS = 1024
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


@dataclass
class Pattern:
    """``count`` sequences that each hold pieces of these lengths."""

    count: int
    lengths: list[int]


def pack_histogram(pieces_of_length: dict[int, int], capacity: int) -> list[Pattern]:
    """Plan sequences of at most ``capacity`` for so many pieces of each length."""
    open_by_space: list[list[Pattern]] = [[] for _ in range(capacity + 1)]
    emptiest = 0
    for length in sorted(pieces_of_length, reverse=True):
        left = pieces_of_length[length]
        while left:
            while emptiest and not open_by_space[emptiest]:
                emptiest -= 1
            if emptiest >= length and emptiest:
                pattern = open_by_space[emptiest].pop()
            else:
                pattern = Pattern(left, [])
            used = min(left, pattern.count)
            space = capacity - sum(pattern.lengths)
            if pattern.count > used:
                open_by_space[space].append(Pattern(pattern.count - used, pattern.lengths))
            open_by_space[space - length].append(Pattern(used, [*pattern.lengths, length]))
            emptiest = max(emptiest, space - length)
            left -= used
    return [p for patterns in reversed(open_by_space) for p in patterns]


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenise whole texts and cut each into pieces of at most ``capacity`` ids."""
    content = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = load_tokenizer(content.value)
        for batch in batches:
            rows, starts, lengths, sums, totals = [], [], [], [], []
            for row, ids in encode_texts(words, batch.column(1), end_id):
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    rows.append(row)
                    starts.append(start)
                    lengths.append(len(piece))
                    sums.append(zlib.crc32(piece.astype("<u4", copy=False)))
                    totals.append(len(ids))
            ids = batch.column(0).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [ids, *(pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals))],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def _ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0; a common length is counted in many buckets at once."""
    bucketed = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_BUCKETS)))
    sizes = bucketed.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "start")
    numbered = bucketed.withColumn("nth", F.row_number().over(within) - 1)
    return numbered.join(sizes, ["length", "bucket"]).withColumn("rank", F.col("nth") + F.col("earlier")).drop("bucket", "nth", "earlier")


def _slots(patterns: list[Pattern]) -> tuple[np.ndarray, ...]:
    """Per place in a pattern: the first (length, rank) that goes there, the pattern's first sequence and the offset."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for pattern in patterns:
        offset = 0
        for length in pattern.lengths:
            rank = taken.get(length, 0)
            taken[length] = rank + pattern.count
            rows.append((length, rank, sequence, offset))
            offset += length
        sequence += pattern.count
    length, rank, sequences, offsets = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4).T
    return (length << 44) + rank, rank, sequences, offsets


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """Place every document's token ids, ``end_id`` last, into sequences of at most ``capacity`` ids.

    Takes ``doc_id, text``; other columns are ignored.  Returns one row per
    piece: ``doc_id, start`` (ids of the document before it), ``length,
    ids_crc32, doc_tokens, sequence_id, offset``.  Sequences are numbered from 0
    and filled without gaps.  A null text is an empty one and has just the end
    id; repeated rows are packed as often as they occur; no rows give no rows.
    """
    pieces = stored(cut_documents(docs, read_tokenizer(tokenizer_path), capacity, end_id), "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = docs.sparkSession.sparkContext.broadcast(_slots(pack_histogram(histogram, capacity)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, first_rank, sequences, offsets = slots.value
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(keys, (length << 44) + rank, side="right") - 1
            placed = [pa.array(sequences[at] + rank - first_rank[at]), pa.array(offsets[at])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *placed], [*batch.schema.names[:5], "sequence_id", "offset"])

    ranked = _ranked(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "rank")
    return ranked.mapInArrow(run, f"{PIECES}, sequence_id long, offset long")
