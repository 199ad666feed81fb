"""Language identification by cross-parsing.

Labelled text of each language is turned into an automaton that knows all its
substrings.  A text is parsed against it into the longest phrases that occur
there; the language whose text explains it with the fewest phrases, weighted by
the bits it takes to point at one, wins.  The automata are built by tasks and lie
in the shared folder, so their number is not bounded by one machine's memory.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklens.llm.stored import open_folder
from tracklens.llm.textscan import TextBlock, text_blocks
from tracklens.session import fresh_dir

STRETCH = 256  # texts are parsed in stretches of so many bytes, all at the same time
HELD = 16  # automata that a task keeps; it reads further ones anew for every batch of texts

_IS_LETTER = np.zeros(256, dtype=bool)
_IS_LETTER[97:123] = _IS_LETTER[128:] = True


@dataclass
class Automaton:
    """Transitions ``next[state, column[byte]]`` over all substrings of a reference text; state 0 is the start, and no goal."""

    name: str
    column: np.ndarray
    next: np.ndarray
    bits: float


@dataclass
class Language:
    """A learned language, whose automaton is a file in a shared folder."""

    name: str
    folder: str
    file: str

    def read(self) -> Automaton:
        with open_folder(self.folder).open_input_stream(self.file) as data, np.load(io.BytesIO(data.read())) as arrays:
            return Automaton(self.name, arrays["column"], arrays["next"], float(arrays["bits"]))


def build_automaton(name: str, reference: bytes) -> Automaton:
    """The suffix automaton of a reference text; all bytes that are no letters count as one gap symbol."""
    letters = np.frombuffer(reference, dtype=np.uint8)
    used = np.unique(letters[_IS_LETTER[letters]])
    column = np.where(_IS_LETTER, 1, 0)  # column 1 has no transitions: letters that the language lacks
    column[used] = np.arange(2, 2 + len(used))
    moves: list[dict[int, int]] = [{}]
    fallback, longest = [-1], [0]
    last = 0
    for symbol in column[letters].tolist():
        state = len(moves)
        moves.append({})
        longest.append(longest[last] + 1)
        fallback.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = fallback[at]
        if at >= 0:
            goal = moves[at][symbol]
            if longest[goal] > longest[at] + 1:  # split: shorter substrings of the goal now end here as well
                half = len(moves)
                moves.append(dict(moves[goal]))
                longest.append(longest[at] + 1)
                fallback.append(fallback[goal])
                fallback[goal] = half
                while at >= 0 and moves[at].get(symbol) == goal:
                    moves[at][symbol] = half
                    at = fallback[at]
                goal = half
            fallback[state] = goal
        last = state
    table = np.zeros((len(moves), 2 + len(used)), dtype=np.int32)
    for state, own in enumerate(moves):
        for symbol, goal in own.items():
            table[state, symbol] = goal
    return Automaton(name, column, table, float(np.log2(max(len(reference), 2))))


def count_phrases(block: TextBlock, automaton: Automaton) -> np.ndarray:
    """How many longest matches each text of a block falls into, stretch by stretch."""
    sizes = np.diff(block.offsets)
    pieces = -(-sizes // STRETCH)
    owner = np.repeat(np.arange(block.rows), pieces)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = block.offsets[owner] + nth * STRETCH
    lengths = np.minimum(block.offsets[owner + 1] - starts, STRETCH)
    order = np.argsort(-lengths, kind="stable")
    owner, starts, lengths = owner[order], starts[order], lengths[order]
    live = np.searchsorted(-lengths, -np.arange(STRETCH), side="left")
    width = automaton.next.shape[1]
    table, from_start = automaton.next.ravel(), automaton.next[0]
    symbols = automaton.column[block.data]
    state = np.zeros(len(owner), dtype=np.int64)
    phrases = np.zeros(len(owner), dtype=np.int64)
    for step, n in enumerate(live.tolist()):
        if not n:
            break
        symbol = symbols[starts[:n] + step]
        goal = table[state[:n] * width + symbol]
        begins = np.flatnonzero((goal == 0) | (state[:n] == 0))
        phrases[begins] += 1
        goal[begins] = from_start[symbol[begins]]
        state[:n] = goal
    return np.bincount(owner, weights=phrases, minlength=block.rows)


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode("utf-8", "replace")))


def learn_languages(labelled: DataFrame, pieces: int = 240, piece_chars: int = 200) -> list[Language]:
    """Learn every language of ``text, lang`` from a bounded sample.

    Each is learned from about ``pieces`` random rows that give ``piece_chars``
    characters from a random place.
    """
    known = labelled.where("text is not null and lang is not null").select(F.col("lang").cast("string"), "text")
    sizes = known.groupBy("lang").count()
    place = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - piece_chars, F.lit(1))) + 1
    sample = (
        known.join(F.broadcast(sizes), "lang")
        .where(F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1 << 30)).cast("double") * F.col("count") < pieces * float(1 << 30))
        .select("lang", F.lower(F.col("text").substr(place.cast("int"), F.lit(piece_chars))).alias("piece"))
        .distinct()
    )
    folder = fresh_dir(labelled.sparkSession, "languages")

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        name, file, data = rows["lang"].iloc[0], f"{uuid.uuid4().hex}.npz", io.BytesIO()
        automaton = build_automaton(name, b"\n".join(sorted(piece.encode() for piece in rows["piece"])))
        np.savez_compressed(data, column=automaton.column, next=automaton.next, bits=automaton.bits)
        with open_folder(folder).open_output_stream(file) as out:
            out.write(data.getvalue())
        return pd.DataFrame({"lang": [name], "file": [file]})

    built = sample.groupBy("lang").applyInPandas(build, "lang string, file string").collect()
    return [Language(row["lang"], folder, row["file"]) for row in built]


def identify_languages(docs: DataFrame, languages: list[Language]) -> DataFrame:
    """Predict the language of every ``doc_id, text``; other columns are ignored.

    Returns ``doc_id, lang_pred, score``.  The score, from 0 to 1, is the share
    by which the winner needs fewer bits than the runner-up; on a tie the first
    name wins with score 0, and a sole language always wins with 1.  A null text,
    one without letters, or no learned language give ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(sorted(languages, key=lambda a: a.name))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned, held = shared.value, {}
        names = np.array([x.name for x in learned] + ["und"], dtype=object)
        for batch in batches:
            blocks = list(text_blocks(pc.utf8_lower(batch.column(1))))
            best = np.full(len(batch), len(learned))
            first, second = np.full((2, len(batch)), np.inf)
            for number, language in enumerate(learned):
                automaton = held.get(number) or language.read()
                if len(held) < HELD:
                    held[number] = automaton
                for block in blocks:
                    own = slice(block.first, block.first + block.rows)
                    bits = count_phrases(block, automaton) * automaton.bits
                    best[own] = np.where(bits < first[own], number, best[own])
                    second[own] = np.minimum(second[own], np.maximum(first[own], bits))
                    first[own] = np.minimum(first[own], bits)
            score = np.where(np.isfinite(second), 1 - np.where(np.isfinite(first), first, 0) / np.maximum(second, 1e-9), 1.0)
            for block in blocks:
                plain = np.diff(np.concatenate(([0], np.cumsum((block.data >= 97) & (block.data < 123))))[block.offsets])
                for row in np.flatnonzero(plain == 0).tolist():
                    if not _has_letter(block.text(row)):
                        best[block.first + row] = len(learned)
            score[best == len(learned)] = 0
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[best].tolist(), pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
