"""Mine hard negatives: for a vector and each of its nearest equals in label, the other-label vectors that score close below.

Scores are exact integer inner products, but few are computed.  Every vector is
rotated and described by one-bit codes: the signs of its components, with the
stored alignment of code and vector, then the signs of what is left, and the
length of the last remainder.  Bit counts between these codes and an anchor's
give an estimate of the score, and by Cauchy and Schwarz the remainders bound
how far it can be off.  Only vectors whose interval reaches the wanted range
are scored, so no result is lost.

Spark spreads the vectors over tasks; each holds its share and reads the anchors
block by block from the shared folder, keeping the best few of each.  What the
tasks found is merged per anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklens.llm.stored import open_folder, stored
from tracklens.session import fresh_dir

CODES = 2  # one-bit codes of each vector
PLANES = 4  # one-bit codes, of halving weight, of each anchor
SHARE_ROWS = 1 << 19  # vectors that a task holds at once
ANCHOR_ROWS = 256
_ROUNDING = 1e-5  # of the product of lengths; covers the estimates' 32-bit arithmetic


def _packed(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)


def rotation(size: int, seed: int = 11) -> np.ndarray:
    """A fixed random rotation of ``size`` dimensions."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


@dataclass
class Vectors:
    """Whole-number vectors with their codes; ``weights[:, k]`` is how far the signs of code k reach in each vector."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    codes: np.ndarray
    weights: np.ndarray
    coded: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, values: np.ndarray, turn: np.ndarray) -> Vectors:
        rest, coded = values @ turn, np.zeros(values.shape)
        codes, weights = [], []
        for _ in range(CODES):
            signs = rest >= 0
            weight = np.abs(rest).mean(axis=1)  # the alignment of remainder and code, over the code's length
            part = np.where(signs, weight[:, None], -weight[:, None])
            coded += part
            rest = rest - part
            codes.append(_packed(signs))
            weights.append(weight.astype(np.float32))
        return cls(ids, labels, values, np.stack(codes, axis=1), np.stack(weights, axis=1), np.linalg.norm(coded, axis=1), np.linalg.norm(rest, axis=1))

    @classmethod
    def joined(cls, parts: list[Vectors]) -> Vectors:
        """All parts as one, in the order of labels."""
        columns = [np.concatenate(x) for x in zip(*(vars(p).values() for p in parts))]
        order = np.argsort(columns[1], kind="stable")
        return cls(*(c[order] for c in columns))


@dataclass
class Anchors:
    """A block of anchors, each approximated by ``step`` times a sum of signs with weights 1, 2, 4 and so on."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    lengths: np.ndarray
    planes: np.ndarray
    step: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, values: np.ndarray, turn: np.ndarray) -> Anchors:
        turned = values @ turn
        top = (1 << PLANES) - 1
        step = np.maximum(np.abs(turned).max(axis=1, keepdims=True), 1e-9) / top
        level = np.clip(np.floor((turned / step + top + 1) / 2), 0, top).astype(np.int64)
        left = turned - step * (2 * level - top)
        planes = np.stack([_packed(level >> k & 1 > 0) for k in range(PLANES)], axis=1)
        return cls(ids, labels, values, np.linalg.norm(turned, axis=1), planes, step[:, 0], np.linalg.norm(left, axis=1))

    def of_label(self, label: int) -> tuple[np.ndarray, Anchors]:
        own = np.flatnonzero(self.labels == label)
        return own, Anchors(*(x[own] for x in vars(self).values()))


def score_intervals(anchors: Anchors, vectors: Vectors, part: slice) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible score of every anchor with every vector of ``part``."""
    size = vectors.values.shape[1]
    middle = np.zeros((len(anchors.ids), len(vectors.ids[part])), dtype=np.float32)
    for nth in range(CODES):
        differing = np.zeros(middle.shape, dtype=np.float32)
        for k in range(PLANES):
            for word in range(size // 64):
                differing += np.bitwise_count(anchors.planes[:, k, word, None] ^ vectors.codes[part, nth, word]) * np.float32(2 << k)
        middle += (np.float32(size * ((1 << PLANES) - 1)) - differing) * vectors.weights[part, nth]
    middle *= anchors.step[:, None].astype(np.float32)
    ours = np.stack((anchors.error, anchors.lengths), axis=1)
    theirs = np.stack((vectors.coded[part], vectors.rest[part] + _ROUNDING * (vectors.coded[part] + vectors.rest[part])))
    width = (ours @ theirs).astype(np.float32) * np.float32(1.00001)
    return middle - width, middle + width


def _scores(anchors: Anchors, vectors: Vectors, a: np.ndarray, v: np.ndarray) -> np.ndarray:
    out = np.empty(len(a), dtype=np.int64)
    for at in range(0, len(a), 1 << 16):
        pick = slice(at, at + (1 << 16))
        out[pick] = np.einsum("ij,ij->i", anchors.values[a[pick]].astype(np.int64), vectors.values[v[pick]].astype(np.int64))
    return out


def _chunks(start: int, end: int) -> Iterator[slice]:
    """Pieces that grow from small ones, which give a first bound cheaply."""
    size = 64
    while start < end:
        yield slice(start, min(end, start + size))
        start, size = start + size, min(2 * size, 4096)


class Best:
    """The first ``most`` found vectors of every list, by falling score, then rising id."""

    def __init__(self, lists: int, most: int):
        self.most = most
        self.lists, self.scores, self.ids = (np.zeros(0, dtype=np.int64) for _ in range(3))
        self.least = np.full(lists, -np.inf)

    def add(self, lists: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        if not len(lists):
            return
        lists, scores, ids = (np.concatenate(x) for x in ((self.lists, lists), (self.scores, scores), (self.ids, ids)))
        order = np.lexsort((ids, -scores, lists))
        lists = lists[order]
        place = np.arange(len(lists)) - np.searchsorted(lists, lists)
        keep = order[place < self.most]
        self.lists, self.scores, self.ids = lists[place < self.most], scores[keep], ids[keep]
        full = place == self.most - 1
        self.least[lists[full]] = scores[order[full]]


def nearest_equals(anchors: Anchors, vectors: Vectors, most: int) -> Best:
    """The best-scoring vectors of each anchor's own label, without itself."""
    best = Best(len(anchors.ids), most)
    for label in np.unique(anchors.labels):
        own, block = anchors.of_label(label)
        for part in _chunks(*np.searchsorted(vectors.labels, [label, label + 1])):
            _, high = score_intervals(block, vectors, part)
            a, v = np.nonzero(high >= best.least[own, None])
            a, v = own[a], v + part.start
            other = anchors.ids[a] != vectors.ids[v]
            a, v = a[other], v[other]
            best.add(a, _scores(anchors, vectors, a, v), vectors.ids[v])
    return best


def close_below(anchors: Anchors, positives: np.ndarray, vectors: Vectors, most: int, least_percent: int) -> Best:
    """For each anchor and each of its positives' scores, the best vectors of other labels in the range below that score.

    ``positives`` has one row per anchor, missing scores as -1, which no range includes.
    """
    width = positives.shape[1]
    best = Best(positives.size, most)
    lowest = -(-least_percent * positives // 100)
    for part in _chunks(0, len(vectors.ids)):
        low, high = score_intervals(anchors, vectors, part)
        wanted = np.where(positives >= 0, np.maximum(lowest, best.least.reshape(positives.shape)), np.inf).min(axis=1, initial=np.inf)
        near = (high >= wanted[:, None]) & (low <= positives.max(axis=1, initial=-1)[:, None])
        near &= anchors.labels[:, None] != vectors.labels[part]
        a, v = np.nonzero(near)
        v += part.start
        scores = _scores(anchors, vectors, a, v)
        for nth in range(width):
            top = positives[a, nth]
            fits = (scores <= top) & (scores >= lowest[a, nth]) & (scores >= best.least[a * width + nth]) & (top >= 0)
            best.add(a[fits] * width + nth, scores[fits], vectors.ids[v[fits]])
    return best


def _matrix(column: pa.Array, size: int, fill: int = 0) -> np.ndarray:
    """Lists as rows of ``size``, filled up at their ends, in the narrowest whole-number type that holds them."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    counts = np.diff(column.offsets.to_numpy())
    kind = next(k for k in (np.int16, np.int32, np.int64) if not len(flat) or np.iinfo(k).min <= flat.min() and flat.max() <= np.iinfo(k).max)
    out = np.full((len(column), size), fill, dtype=kind)
    out[np.arange(size) < counts[:, None]] = flat
    return out


def _shares(batches: Iterator[pa.RecordBatch], size: int, turn: np.ndarray) -> Iterator[Vectors]:
    """A task's vectors in groups of bounded size."""
    parts, held = [], 0
    for batch in batches:
        if len(batch):
            parts.append(Vectors.of(*_columns(batch, size), turn))
            held += len(batch)
        if held >= SHARE_ROWS:
            yield Vectors.joined(parts)
            parts, held = [], 0
    if parts:
        yield Vectors.joined(parts)


def _columns(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return batch["id"].to_numpy(), batch["label"].to_numpy(), _matrix(batch["vector"], size)


def _anchor_blocks(folder: str) -> Iterator[pa.RecordBatch]:
    files = open_folder(folder)
    for info in sorted(files.get_file_info(FileSelector("")), key=lambda f: f.path):
        if info.path.endswith(".parquet"):
            with files.open_input_file(info.path) as file:
                yield from (b for b in pq.ParquetFile(file).iter_batches(ANCHOR_ROWS) if len(b))


def _written(anchors: DataFrame) -> str:
    """Store anchors in the order of their labels, for the tasks to read block by block; returns the folder."""
    folder = fresh_dir(anchors.sparkSession, "anchors")
    anchors.sort("label", "id").write.parquet(folder)
    return folder


def _usable(vectors: DataFrame, anchor: Column, scale: int) -> DataFrame:
    """``id, label, vector, is_anchor`` with whole numbers, one row per id."""
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        F.coalesce(anchor, F.lit(False)).alias("is_anchor"))
    return _first(rows, ["id"], ["label", "vector", "is_anchor"], 1)


def _first(rows: DataFrame, by: list[str], order: list, most: int) -> DataFrame:
    """The first ``most`` rows of each group; ``place`` counts them from 1 where more than one stays."""
    placed = rows.withColumn("place", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("place") <= most)
    return placed if most > 1 else placed.drop("place")


def hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256
) -> DataFrame:
    """Hard negatives of the rows of ``vectors (vec_id, embedding, label)`` for which ``anchor`` holds.

    Components are scaled and rounded down to whole numbers; a score is an inner
    product of those.  An anchor's positives are the ``positives`` other rows of
    its label with the highest scores.  For each, the up to ``negatives``
    highest-scoring rows of other labels follow whose score is at least
    ``least_percent`` of the positive's and no higher.  Equal scores go by rising
    id.  Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``, nothing for positives without negatives.

    Rows without id or label, and vectors that are null or have a null or
    infinite component, take no part; rows that share an id count as one;
    shorter vectors are filled up with zeros; an empty table gives no rows.
    """
    rows = stored(_usable(vectors, anchor, scale), "whole-vectors")
    # More equal vectors of one label than this can never be chosen: all places would be taken by smaller ids.
    candidates = stored(_first(rows, ["label", "vector"], ["id"], 1 + max(positives, negatives)).select("id", "label", "vector"), "candidates")
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    size = -(-longest // 64) * 64

    def searched(anchors: str, find: Callable[[pa.RecordBatch, Anchors, Vectors], list], schema: str) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            turn = rotation(size)
            for share in _shares(batches, size, turn):
                for block in _anchor_blocks(anchors):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in find(block, Anchors.of(*_columns(block, size), turn), share)], [f.split()[0] for f in schema.split(", ")])

        return candidates.mapInArrow(run, schema)

    def equals(block: pa.RecordBatch, own: Anchors, share: Vectors) -> list:
        best = nearest_equals(own, share, positives)
        return [own.ids[best.lists], best.ids, best.scores]

    chosen = rows.where("is_anchor").drop("is_anchor")
    found = searched(_written(chosen), equals, "id long, positive_id long, positive_score long")
    found = _first(found, ["id"], [F.desc("positive_score"), "positive_id"], max(2, positives)).where(F.col("place") <= positives)
    listed = found.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("found"))
    listed = listed.select("id", F.col("found.positive_id").alias("positives"), F.col("found.positive_score").alias("scores"))

    def below(block: pa.RecordBatch, own: Anchors, share: Vectors) -> list:
        scores, ids = (_matrix(block[c], positives, -1).astype(np.int64) for c in ("scores", "positives"))
        best = close_below(own, scores, share, negatives, least_percent)
        return [own.ids[best.lists // positives], ids.ravel()[best.lists], scores.ravel()[best.lists], best.ids, best.scores]

    result = searched(_written(chosen.join(listed, "id")), below,
                      "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    result = _first(result, ["anchor_id", "positive_id"], [F.desc("negative_score"), "negative_id"], max(2, negatives)).where(F.col("place") <= negatives)
    return result.select("anchor_id", "positive_id", F.col("place").alias("rank"), "negative_id", "positive_score", "negative_score")
