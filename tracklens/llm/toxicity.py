"""Toxicity categories by a chain of linear models over the words of a text.

The categories are predicted one after another, and each model also sees the
probabilities of the earlier ones.  While training, those come from models that
did not see the document, so later models learn to trust them no more than
they deserve.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklens.llm.textscan import TextBlock, find_words, mix, text_blocks

FOLDS = 5
STEM_BYTES = 6

_MARKS = np.ones(256, dtype=bool)
_MARKS[48:58] = _MARKS[65:91] = _MARKS[97:123] = _MARKS[128:] = False
_LOWER = np.arange(256)
_LOWER[65:91] += 32


def text_features(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every distinct word and word beginning of each text of a block."""
    stems = find_words(block, _MARKS, _LOWER, STEM_BYTES)
    words = find_words(block, _MARKS, _LOWER)
    rows = np.concatenate((words.rows(), stems.rows()))
    features = np.concatenate((words.hashes, mix(stems.hashes)))
    _, first = np.unique(mix(features) + mix(rows.astype(np.uint64) + np.uint64(1)), return_index=True)
    return rows[first], features[first]


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the last weight is the constant."""
    x = np.column_stack((x, np.ones(len(x))))
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - penalty * weights
        step = np.linalg.solve((x.T * np.maximum(p * (1 - p), 1e-6)) @ x + np.diag(penalty), slope)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


@dataclass
class Chain:
    categories: list[str]
    vocabulary: np.ndarray
    weights: list[np.ndarray]

    def predict(self, present: np.ndarray) -> np.ndarray:
        """Probabilities of all categories for rows of 0/1 features."""
        out = np.zeros((len(present), 0))
        for weights in self.weights:
            score = np.column_stack((present, out)) @ weights[:-1] + weights[-1]
            out = np.column_stack((out, 1 / (1 + np.exp(-np.clip(score, -30, 30)))))
        return out


def _present(rows: np.ndarray, features: np.ndarray, vocabulary: np.ndarray, count: int) -> np.ndarray:
    out = np.zeros((count, len(vocabulary)), dtype=np.float32)
    if len(vocabulary):
        at = np.minimum(np.searchsorted(vocabulary, features), len(vocabulary) - 1)
        known = vocabulary[at] == features
        out[rows[known], at[known]] = 1
    return out


def _telling(rows: np.ndarray, features: np.ndarray, labels: np.ndarray, most: int, least_rows: int) -> np.ndarray:
    """The features whose share among a category's rows differs most clearly from the rest's."""
    names, which = np.unique(features, return_inverse=True)
    total = np.bincount(which, minlength=len(names))
    chosen = []
    for y in labels.T:
        yes = np.bincount(which, weights=y[rows], minlength=len(names))
        n1, n0 = max(y.sum(), 1), max((1 - y).sum(), 1)
        share = total / len(y)
        z = np.abs(yes / n1 - (total - yes) / n0) / np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / n1 + 1 / n0))
        z[total < least_rows] = 0
        best = np.argsort(-z, kind="stable")[:most]
        chosen.append(names[best[z[best] > 3]])
    return np.unique(np.concatenate(chosen))


def learn_chain(docs: DataFrame, labels: DataFrame, categories: list[str], sample_rows: int = 8_000, features: int = 250) -> Chain:
    """Train on about ``sample_rows`` rows of ``labels (doc_id, <category> 0/1, ...)`` and their ``docs (doc_id, text)``."""
    own = labels.select(F.col("doc_id").cast("long"), *(F.col(c).cast("double") for c in categories)).dropna()
    share = F.lit(float(sample_rows) * (1 << 30) / max(1, own.count()))
    own = own.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < share).dropDuplicates(["doc_id"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                rows, hashes = text_features(block)
                order = np.argsort(rows, kind="stable")
                ends = np.searchsorted(rows[order], np.arange(block.rows + 1))
                packed = hashes[order]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(block.first, block.rows) for i in (0, *range(2, batch.num_columns))),
                     pa.array([packed[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())],
                    ["doc_id", *categories, "features"],
                )

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(own), "doc_id")
    schema = f"doc_id long, {', '.join(f'`{c}` double' for c in categories)}, features binary"
    sample = sorted(texts.mapInArrow(run, schema).collect(), key=lambda r: r["doc_id"])
    if not sample:
        return Chain(categories, np.zeros(0, np.uint64), [np.append(np.zeros(k), -30.0) for k in range(len(categories))])
    hashes = [np.frombuffer(r["features"], np.uint64) for r in sample]
    rows = np.repeat(np.arange(len(sample)), [len(h) for h in hashes])
    y = np.array([[r[c] for c in categories] for r in sample])
    fold = mix(np.array([r["doc_id"] for r in sample], dtype=np.int64).view(np.uint64)) % np.uint64(FOLDS)
    flat, least = np.concatenate(hashes), max(3, len(sample) // 2000)

    def telling(known: np.ndarray) -> np.ndarray:
        """The vocabulary that the ``known`` rows alone suggest."""
        inside = known[rows]
        return _telling((np.cumsum(known) - 1)[rows[inside]], flat[inside], y[known], features, least)

    vocabulary = telling(np.ones(len(sample), bool))
    # A prediction for a held-out fold may not owe anything to its labels, its choice of features included.
    folds = [(fold == f, telling(fold != f)) for f in range(FOLDS) if 0 < (fold == f).sum() < len(sample)]
    x, earlier, weights = _present(rows, flat, vocabulary, len(sample)), np.zeros((len(sample), 0)), []
    for k in range(len(categories)):
        weights.append(fit_logistic(np.column_stack((x, earlier)), y[:, k]))
        unseen = np.zeros(len(sample))
        for held, own in folds:
            seen = np.column_stack((_present(rows, flat, own, len(sample)), earlier))
            w = fit_logistic(seen[~held], y[~held, k])
            unseen[held] = 1 / (1 + np.exp(-np.clip(seen[held] @ w[:-1] + w[-1], -30, 30)))
        earlier = np.column_stack((earlier, unseen))
    return Chain(categories, vocabulary, weights)


def rate_toxicity(docs: DataFrame, chain: Chain) -> DataFrame:
    """Probability of every category for each ``doc_id, text``: ``doc_id, p_<category>, ...``.

    A null or empty text has no features and gets the models' base rates.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    names = [f"p_{c}" for c in chain.categories]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                rows, hashes = text_features(block)
                chances = shared.value.predict(_present(rows, hashes, shared.value.vocabulary, block.rows))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.rows), *map(pa.array, chances.T)], ["doc_id", *names])

    schema = f"doc_id long, {', '.join(f'`{n}` double' for n in names)}"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
