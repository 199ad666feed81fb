"""Find and cut passages of evaluation sets in training documents.

Every shard of documents gets a full-text index, in which all test phrases are
searched at once.  Words that occur in no phrase split the texts beforehand:
no occurrence can reach over them, so only the runs between them are indexed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklens.llm.fmindex import FMIndex
from tracklens.llm.textscan import TextBlock, Words, find_words, ranges, text_blocks
from tracklens.session import pass_fewer_rows

SHARD_BYTES = 16 << 20
ITEMS_PER_PASS = 20_000

_SEPARATOR = np.ones(256, dtype=bool)
_SEPARATOR[0x30:0x3A] = _SEPARATOR[0x41:0x5B] = _SEPARATOR[0x61:0x7B] = _SEPARATOR[0x80:] = False
_FOLD = np.arange(256)
_FOLD[0x41:0x5B] += 32


@dataclass
class Phrases:
    """Distinct test phrases as rows of symbols, and the items that each comes from."""

    vocabulary: np.ndarray
    symbols: np.ndarray
    lengths: np.ndarray
    first_item: np.ndarray
    items: np.ndarray
    names: list[str | None]


def build_phrases(names: list[str | None], texts: list[str | None], window: int) -> Phrases:
    """All windows of ``window`` words of each item; a shorter item is one phrase, one without words is none."""
    rows, owners = [], []
    for block in text_blocks(pa.array(texts, pa.string())):
        words = find_words(block, _SEPARATOR, _FOLD)
        for row in range(block.rows):
            own = words.hashes[words.first[row]:words.first[row + 1]]
            for start in range(max(1, len(own) - window + 1) if len(own) else 0):
                rows.append(own[start:start + window])
                owners.append(block.first + row)
    lengths = np.array([len(r) for r in rows], dtype=np.int64)
    vocabulary, flat = np.unique(np.concatenate(rows) if rows else np.zeros(0, np.uint64), return_inverse=True)
    symbols = np.zeros((len(rows), window), dtype=np.int64)
    symbols[np.arange(window) < lengths[:, None]] = flat + 2
    symbols, phrase = np.unique(symbols, axis=0, return_inverse=True)
    pairs = np.unique(np.stack((phrase.ravel(), np.array(owners, dtype=np.int64)), axis=1), axis=0) if rows else np.zeros((0, 2), np.int64)
    return Phrases(vocabulary, symbols, (symbols > 0).sum(axis=1), np.searchsorted(pairs[:, 0], np.arange(len(symbols) + 1)), pairs[:, 1], names)


def _occurrences(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Phrase numbers and the block's word numbers where they begin."""
    none = np.zeros(0, dtype=np.int64)
    if not len(phrases.lengths) or not len(words.hashes):
        return none, none
    at = np.minimum(np.searchsorted(phrases.vocabulary, words.hashes), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[at] == words.hashes
    starts_run = known.copy()
    starts_run[1:] &= ~known[:-1]
    text_starts = words.first[:-1][np.diff(words.first) > 0]
    starts_run[text_starts] = known[text_starts]
    place = np.flatnonzero(known)
    run = np.cumsum(starts_run[place]) - 1
    keep = np.bincount(run)[run] >= phrases.lengths.min() if len(run) else run.astype(bool)
    place, run = place[keep], run[keep]
    if not len(place):
        return none, none
    gap = np.concatenate(([0], run[1:] != run[:-1])).cumsum()  # symbol 1 stands between runs
    symbols = np.ones(len(place) + int(gap[-1]), dtype=np.int64)
    words_at = np.zeros(len(symbols), dtype=np.int64)
    symbols[np.arange(len(place)) + gap] = at[place] + 2
    words_at[np.arange(len(place)) + gap] = place
    index = FMIndex(symbols, len(phrases.vocabulary) + 2)
    phrase, position = index.locate(*index.search(phrases.symbols, phrases.lengths))
    return phrase, words_at[position]


def _merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Overlapping or touching ranges as one, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(zip(starts.tolist(), ends.tolist())):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_passages(block: TextBlock, phrases: Phrases) -> tuple[np.ndarray, dict[int, tuple[list[tuple[int, int]], set[int]]]]:
    """Words per text and, for texts with occurrences, their merged word ranges and the items found."""
    words = find_words(block, _SEPARATOR, _FOLD)
    phrase, word = _occurrences(words, phrases)
    rows = np.searchsorted(words.first, word, side="right") - 1
    order = np.argsort(rows, kind="stable")
    phrase, word, rows = phrase[order], word[order], rows[order]
    found = {}
    hit, begin = np.unique(rows, return_index=True)
    for row, a, b in zip(hit.tolist(), begin.tolist(), [*begin[1:].tolist(), len(rows)]):
        own = np.unique(phrase[a:b])
        counts = phrases.first_item[own + 1] - phrases.first_item[own]
        items = set(phrases.items[ranges(phrases.first_item[own], counts)].tolist())
        start = word[a:b] - words.first[row]
        found[row] = (_merged(start, start + phrases.lengths[phrase[a:b]]), items)
    return np.diff(words.first), found


def _item_passes(benchmark: DataFrame, window: int) -> Iterator[Phrases]:
    """The test items in groups of bounded number, so that each fits a broadcast."""
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string"), "text")
    names, texts = [], []
    for row in items.toLocalIterator():
        names.append(row[0])
        texts.append(row[1])
        if len(names) == ITEMS_PER_PASS:
            yield build_phrases(names, texts, window)
            names, texts = [], []
    yield build_phrases(names, texts, window)


REPORT = "doc_id long, n_words long, spans array<struct<start:long,end:long>>, items array<string>"


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Where items of ``benchmark (item_id, text)`` occur in ``docs (doc_id, text)``.

    Words are runs of letters, digits and non-ASCII characters, compared without
    ASCII case.  An item matches by any ``window`` consecutive words, or by all
    its words if it has fewer.  Returns per input row ``doc_id, n_words, spans``
    (merged word ranges, end exclusive) and ``items`` (ids as sorted strings).
    Null texts have no words; items with a null id are searched but not named;
    an empty benchmark finds nothing.  Other columns are ignored.
    """
    out = docs.select(
        F.col("doc_id").cast("long"), F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<start:long,end:long>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"), "text",
    )
    for phrases in _item_passes(benchmark, window):
        shared = docs.sparkSession.sparkContext.broadcast(phrases)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts = np.zeros(len(batch), dtype=np.int64)
                spans, items = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
                for block in text_blocks(batch.column("text"), SHARD_BYTES):
                    counts[block.first:block.first + block.rows], found = find_passages(block, shared.value)
                    for row, (ranges_, numbers) in found.items():
                        row += block.first
                        both = [*((s["start"], s["end"]) for s in spans[row]), *ranges_]
                        starts, ends = np.array(both).T
                        spans[row] = [{"start": a, "end": b} for a, b in _merged(starts, ends)]
                        items[row] = sorted({*items[row], *(n for i in numbers if (n := shared.value.names[i]) is not None)})
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(counts), pa.array(spans, batch.schema.field("spans").type),
                     pa.array(items, batch.schema.field("items").type), batch.column("text")], schema=batch.schema)

        out = out.mapInArrow(run, f"{REPORT}, text string")
    return out.drop("text")


def cut_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with every passage of a test item removed from ``text``; all else stays as it is.

    All items are searched in the unchanged texts, and the last pass cuts what any pass found.
    """
    pass_fewer_rows(docs.sparkSession)
    passes = [docs.sparkSession.sparkContext.broadcast(phrases) for phrases in _item_passes(benchmark, window)]
    out = docs.withColumn("__spans", F.expr("cast(array() as array<struct<start:long,end:long>>)"))
    for nth, shared in enumerate(passes, 1):

        def run(batches: Iterator[pa.RecordBatch], shared=shared, last=nth == len(passes)) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
                kind, spans = columns["__spans"].type, columns.pop("__spans").to_pylist()
                texts = None
                for block in text_blocks(columns["text"], SHARD_BYTES):
                    found = find_passages(block, shared.value)[1]
                    for row in range(block.rows):
                        own = [(s["start"], s["end"]) for s in spans[block.first + row]]
                        if row in found:
                            own = _merged(*np.array([*own, *found[row][0]]).T)
                            spans[block.first + row] = [{"start": a, "end": b} for a, b in own]
                        if last and own:
                            texts = texts or columns["text"].to_pylist()
                            texts[block.first + row] = _without(block.text(row), own)
                if texts:
                    columns["text"] = pa.array(texts, columns["text"].type)
                if not last:
                    columns["__spans"] = pa.array(spans, kind)
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

        out = out.mapInArrow(run, docs.schema if nth == len(passes) else out.schema)
    return out


def _without(text: bytes, spans: list[tuple[int, int]]) -> str:
    data = np.frombuffer(text, dtype=np.uint8)
    words = find_words(TextBlock(0, data, np.array([0, len(data)])), _SEPARATOR, _FOLD)
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:words.starts[start]])
        at = int(words.ends[end - 1])
    return b"".join([*kept, text[at:]]).decode("utf-8")


