"""Quality rules: counts over a text's words and lines, and a perplexity band for its language.

Word pairs are counted over all documents, with one smoothed model per language;
documents without a language have a model of their own.  A document is rejected
if its perplexity lies outside its language's band, above (noise, shuffled
words) or below (repetition, boilerplate).  Its own words don't count in the
model that judges it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tracklens.llm.perplexity import GROUP_BYTES, SCAN_BYTES, Models, fit_models, mean_bits
from tracklens.llm.stored import stored
from tracklens.llm.textscan import WHITE_SPACE, TextBlock, Words, find_words, mix, text_blocks
from tracklens.session import pass_fewer_rows

REPEAT_WINDOW = 5

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
_LINE_END = np.arange(256) == 10
_BEGINS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])


def _repeat_words(words: Words) -> np.ndarray:
    """Words per text that lie in a window of words which the text has more than once."""
    texts, rows = len(words.first) - 1, words.rows()
    n = len(rows) - REPEAT_WINDOW + 1
    if n < 1:
        return np.zeros(texts, dtype=np.int64)
    spread = mix(words.hashes)
    key = mix(rows[:n].astype(np.uint64))
    for k in range(REPEAT_WINDOW):
        key = key * np.uint64(0x9E3779B97F4A7C15) + spread[k:n + k]
    begins = np.flatnonzero(rows[:n] == rows[REPEAT_WINDOW - 1:])
    _, which, times = np.unique(key[begins], return_inverse=True, return_counts=True)
    begins = begins[times[which] > 1]
    change = np.bincount(begins, minlength=len(rows) + 1) - np.bincount(begins + REPEAT_WINDOW, minlength=len(rows) + 1)
    return _per_text(np.cumsum(change[:-1]) > 0, words.first)


def _repeated_lines(block: TextBlock) -> np.ndarray:
    """Lines per text that have a word and equal an earlier line."""
    lines = find_words(block, _LINE_END)
    filled = np.concatenate(([0], np.cumsum(~WHITE_SPACE[block.data])))
    worded = filled[lines.ends] > filled[lines.starts]
    rows = lines.rows()[worded]
    _, first = np.unique(mix(lines.hashes[worded]) + mix(rows.astype(np.uint64) + np.uint64(1)), return_index=True)
    return np.bincount(rows, minlength=block.rows) - np.bincount(rows[first], minlength=block.rows)


def text_counts(block: TextBlock) -> dict[str, np.ndarray]:
    """Counts per text; words are runs of anything but ASCII white space."""
    words = find_words(block)
    return {
        "n_words": np.diff(words.first),
        "word_chars": _per_text(_BEGINS_CHARACTER[block.data] & ~WHITE_SPACE[block.data], block.offsets),
        "n_symbols": _per_text(_SYMBOLS[block.data], block.offsets),
        "n_dup_lines": _repeated_lines(block),
        "n_repeat_words": _repeat_words(words),
    }


def _model_name() -> Column:
    """Names the model of a row's ``lang``; the empty string is that of rows without one."""
    return F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _measured(docs: DataFrame, label: Column, folder: str) -> DataFrame:
    """Counts and bits per word of every text under the models in ``folder``, beside ``label`` as it is."""

    def scored(held: list[tuple[pa.RecordBatch, TextBlock]], models: Models) -> Iterator[pa.RecordBatch]:
        measured = mean_bits([(block, part.column(1).to_pylist()) for part, block in held], models)
        for (part, block), (words, bits) in zip(held, measured):
            counts = text_counts(block)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *(pa.array(counts[c]) for c in COUNTS), part.column(1), pa.array(words), pa.array(bits)],
                ["label", *COUNTS, "model", "scored", "bits"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models, held, size = Models(folder), [], 0
        for batch in batches:
            for block in text_blocks(batch.column(2), SCAN_BYTES):
                held.append((batch.slice(block.first, block.rows), block))
                size += len(block.data)
                if size >= GROUP_BYTES:
                    yield from scored(held, models)
                    held, size = [], 0
        if held:
            yield from scored(held, models)

    read = docs.select(label.alias("label"), _model_name().alias("model"), "text")
    counts = [StructField(c, LongType()) for c in COUNTS]
    schema = StructType([read.schema["label"], *counts, StructField("model", StringType()), StructField("scored", LongType()), StructField("bits", DoubleType())])
    return read.mapInArrow(run, schema)


def _models(docs: DataFrame) -> str:
    return fit_models(docs.select(_model_name().alias("model"), "text"))


def _bands(measured: DataFrame) -> DataFrame:
    """Median bits per model and, for both sides of it, the spread (as a standard deviation) of deviations scaled by text length."""
    full = measured.where("scored > 0")
    middle = full.groupBy("model").agg(F.percentile_approx("bits", 0.5).alias("middle"))
    scaled = full.join(F.broadcast(middle), "model").withColumn("z", (F.col("bits") - F.col("middle")) * F.sqrt("scored"))
    quartiles = F.percentile_approx("z", [0.25, 0.75])
    return scaled.groupBy("model").agg(
        F.first("middle").alias("middle"), F.greatest(-quartiles[0] / 0.6745, F.lit(0)).alias("easier"), F.greatest(quartiles[1] / 0.6745, F.lit(0)).alias("harder"))


def _judged(measured: DataFrame, bands: DataFrame, below: float, above: float, spreads: float) -> DataFrame:
    length = F.sqrt(F.greatest("scored", F.lit(1)))
    lower = F.col("middle") - below - spreads * F.col("easier") / length
    upper = F.col("middle") + above + spreads * F.col("harder") / length
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    inside = F.coalesce((F.col("scored") > 0) & F.col("bits").between(lower, upper), F.lit(False))
    return measured.join(F.broadcast(bands), "model", "left").select(
        "label", *COUNTS, failed.alias("base_failed"), F.pow(F.lit(2.0), "bits").alias("perplexity"),
        F.pow(F.lit(2.0), lower).alias("lower"), F.pow(F.lit(2.0), upper).alias("upper"), (~failed & inside).alias("kept"),
    )


def assess_quality(docs: DataFrame, below: float = 2.0, above: float = 0.1, spreads: float = 2.5) -> DataFrame:
    """Judge every document of ``doc_id, text, lang``; other columns are ignored.

    Returns ``doc_id``, the five counts, ``base_failed`` (fewer than 10 words, or
    over a fifth of the words in repeated windows), ``perplexity`` per word, the
    band ``lower, upper`` and ``kept``.  The band reaches ``spreads`` standard
    deviations for the text's length to both sides of its language's median, and
    ``below`` and ``above`` bits further; copies of a text make it easier to
    predict, so there is more room below.  Null and empty texts fail the base
    rules, texts without letters and digits are not kept; documents with a null
    ``lang`` are compared with each other; an empty table gives no rows.
    """
    measured = stored(_measured(docs, F.col("doc_id").cast("long"), _models(docs)), "text-quality")
    return _judged(measured, _bands(measured), below, above, spreads).withColumnRenamed("label", "doc_id")


def keep_good(docs: DataFrame, below: float = 2.0, above: float = 0.1, spreads: float = 2.5) -> DataFrame:
    """The documents that :func:`assess_quality` keeps, columns unchanged.  Each row is judged by its own text."""
    pass_fewer_rows(docs.sparkSession)
    models = _models(docs)
    bands = stored(_bands(stored(_measured(docs, F.lit(0), models), "text-quality")), "perplexity-bands")
    judged = _judged(_measured(docs, F.struct("*"), models), bands, below, above, spreads)
    return judged.where("kept").select("label.*")
