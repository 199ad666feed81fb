"""Near-duplicate texts by SimHash fingerprints that differ in few bits, found by meeting in the middle.

Two fingerprints at most ``radius`` bits apart have a value between them that is
within half the radius of both.  So every fingerprint emits all values that near
to it, equal values meet in one shuffle, and all fingerprints that meet at a
value are linked: by the triangle inequality none is further than the radius
from another, which is why a chain through them loses no link and no pairs are
listed.

The ball around a 64-bit fingerprint holds 2,081 values for a radius of 4.
Most fingerprints have no neighbour at all; they are set aside first by an exact
test with 131 short keys each: with the bits in three blocks, two of the blocks
together hold at most two thirds of the differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tracklens.llm.components import connected_components
from tracklens.llm.stored import stored
from tracklens.llm.textscan import text_blocks

BITS = 64
_LANES = np.uint64(0x0101010101010101)
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def _majorities(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of ``counts`` hashes, the bits set in over half of them; an empty run gives zero."""
    out = np.zeros(len(counts), dtype=np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    counts = counts[full]
    pieces = -(-counts // 255)  # eight byte-wide counters in a word hold up to 255
    first_piece = np.cumsum(pieces) - pieces
    nth = np.arange(int(pieces.sum())) - np.repeat(first_piece, pieces)
    starts = np.repeat(np.cumsum(counts) - counts, pieces) + 255 * nth
    for bit in range(8):
        sums = np.add.reduceat(hashes >> np.uint64(bit) & _LANES, starts).view(np.uint8).reshape(-1, 8)
        ones = np.add.reduceat(sums.astype(np.int64), first_piece, axis=0)
        for byte in range(8):
            out[full] |= (2 * ones[:, byte] > counts).astype(np.uint64) << np.uint64(8 * byte + bit)
    return out


def simhash_texts(column: pa.Array, shingle_words: int) -> np.ndarray:
    """The 64-bit fingerprint of every text of a column; null counts as empty."""
    from xxhash import xxh64_intdigest

    out = []
    for block in text_blocks(column):
        hashes, counts = [], np.zeros(block.rows, dtype=np.int64)
        for row in range(block.rows):
            words = block.text(row).translate(_LOWER).split()
            if not words:
                continue
            text = b" ".join(words)
            ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
            starts = np.concatenate(([0], ends[:-1] + 1))
            last = ends[shingle_words - 1:] if len(words) >= shingle_words else ends[-1:]
            hashes += [xxh64_intdigest(text[a:b], 42) for a, b in zip(starts.tolist(), last.tolist())]
            counts[row] = len(last)
        out.append(_majorities(np.array(hashes, dtype=np.uint64), counts))
    return np.concatenate(out) if out else np.zeros(0, dtype=np.uint64)


def fingerprints(docs: DataFrame, shingle_words: int = 4, name: Column | None = None) -> DataFrame:
    """``doc_id, fingerprint`` of every document, the fingerprint as a signed long; ``name`` may stand in for the id."""
    read = docs.select((F.col("doc_id").cast("long") if name is None else name).alias("doc_id"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = simhash_texts(batch.column(1), shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], ["doc_id", "fingerprint"])

    return read.mapInArrow(run, StructType([read.schema["doc_id"], StructField("fingerprint", LongType())]))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _flips(bits: list[int], most: int) -> list[int]:
    """All masks with at most ``most`` of the given bits."""
    return [_signed(sum(1 << b for b in chosen)) for n in range(most + 1) for chosen in combinations(bits, n)]


def _longs(values: list[int]) -> str:
    return "array(" + ",".join("-9223372036854775807L - 1L" if v == -(1 << 63) else f"{v}L" for v in values) + ")"


def _meeting(nodes: DataFrame, values: str) -> DataFrame:
    """Spread each node over its values and give each the previous and next node at the same value, if any."""
    at = Window.partitionBy("value").orderBy("node")
    spread = nodes.select("node", F.explode(F.expr(values)).alias("value"))
    return spread.select("node", F.lag("node").over(at).alias("previous"), F.lead("node").over(at).alias("next"))


def fingerprint_links(nodes: DataFrame, radius: int = 4) -> DataFrame:
    """Links ``a, b`` that connect all of ``nodes (node, fingerprint)`` up to ``radius`` bits apart, directly or by others.

    Every returned link joins fingerprints within the radius.  ``radius`` is even, or the ball would reach too far.
    """
    if radius % 2:
        raise ValueError("the radius must be even")
    blocks = [list(range(i * BITS // 3, (i + 1) * BITS // 3)) for i in range(3)]
    keys = []
    for left_out in blocks:
        kept = [b for b in range(BITS) if b not in left_out]
        mask = _signed(sum(1 << b for b in kept))
        flips = _longs(_flips(kept, -(-(2 * radius // 3) // 2)))
        keys.append(f"transform({flips}, f -> (fingerprint & {mask}L) ^ f)")
    near = _meeting(nodes, f"concat({', '.join(keys)})")
    near = near.where("previous is not null or next is not null").select("node").distinct()
    near = stored(nodes.join(near, "node", "left_semi"), "near-fingerprints")
    ball = _longs(_flips(list(range(BITS)), radius // 2))
    met = _meeting(near, f"transform({ball}, f -> fingerprint ^ f)")
    return met.where("previous is not null").select(F.col("node").alias("a"), F.col("previous").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Takes ``doc_id, text``; other columns are ignored.  Returns ``doc_id,
    fingerprint`` (signed long) and ``component_id``, the smallest id of the
    group, one row per input row.  Null and wordless texts have fingerprint
    zero and are linked like others; rows with a null id get their group's id
    but give none.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    nodes = stored(nodes, "distinct-fingerprints")
    groups = connected_components(fingerprint_links(nodes.where("node is not null"), radius))
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """The documents without near-duplicates: of each group, the one with the smallest id stays, columns unchanged.

    Documents are told apart by id and text, so different texts that share an id
    do not replace each other; of equal ids the smallest hash of the text
    decides, and rows without an id come last.  A repeated row stays once.
    """
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"), F.xxhash64("text").alias("text"))
    nodes = fingerprints(docs, shingle_words, own).groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    nodes = stored(nodes, "distinct-fingerprints")
    groups = connected_components(fingerprint_links(nodes.select(F.col("fingerprint").alias("node"), "fingerprint"), radius))
    grouped = nodes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    kept = grouped.groupBy(F.coalesce("component", "fingerprint").alias("group")).agg(F.min("first").alias("kept")).select("kept")
    keyed = docs.select(F.struct("*").alias("doc"), own.alias("kept"))
    return keyed.join(kept, "kept", "left_semi").dropDuplicates(["kept"]).select("doc.*")
