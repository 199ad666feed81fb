"""Token ids of whole texts from a tokenizers file, with every distinct word encoded once per worker.

The supported files drop white space and never merge across it, so the ids of a
text are the ids of its words in order.  Known words are found by their hashes in
a table with open addressing, for a whole block of texts at a time.
"""

from __future__ import annotations

import hashlib
import json
import os
import re

import numpy as np
import pyarrow as pa

from tracklens.llm.textscan import TextBlock, find_words, ranges

MAX_KNOWN_WORDS = 2_000_000
_PLAIN = re.compile("([a-zß-öø-ÿ]*)([!-&(-/:;=-@\\[-`{-~]*)")
_LOADED: dict[str, WordTokenizer] = {}


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's content, to be broadcast; by default the word tokenizer in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        content = f.read()
    spec = json.loads(content)
    if not spec["model"].get("end_of_word_suffix") or "\\s" not in json.dumps(spec["pre_tokenizer"]).replace("\\\\", "\\"):
        raise ValueError("the tokenizer must end words at white space")
    return content


def load_tokenizer(content: str) -> WordTokenizer:
    """The worker's tokenizer for this content; it lives as long as the worker, so later tasks know its words."""
    key = hashlib.sha1(content.encode()).hexdigest()
    if key not in _LOADED:
        _LOADED[key] = WordTokenizer(content)
    return _LOADED[key]


class WordTokenizer:
    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_str(content)
        self._model = self._tokenizer.model
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._byte_names = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100)}
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, dtype=np.uint64)
        self._starts = np.zeros(0, dtype=np.int64)
        self._lengths = np.zeros(0, dtype=np.int64)
        self._ids = np.zeros(0, dtype=np.uint32)
        self._slots = np.full(1 << 16, -1, dtype=np.int32)  # a known word's number, at its hash's first free slot

    def encode_block(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block, back to back, and where each text's ids begin."""
        at, first = self._known_words(block)
        lengths = self._lengths[at]
        ids = self._ids[ranges(self._starts[at], lengths)]
        before = np.concatenate(([0], np.cumsum(lengths)))
        return ids, before[first]

    def count_block(self, block: TextBlock) -> np.ndarray:
        """How often each id occurs in a block."""
        times = np.bincount(self._known_words(block)[0])
        at = np.flatnonzero(times)
        lengths = self._lengths[at]
        ids = self._ids[ranges(self._starts[at], lengths)]
        return np.bincount(ids, np.repeat(times[at], lengths)).astype(np.int64)

    def _known_words(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """The number of every word of a block, after learning the new ones, and each text's first word."""
        words = find_words(block)
        if len(self._hashes) > MAX_KNOWN_WORDS:
            self._forget()
        at = self._find(words.hashes)
        new = np.flatnonzero(at < 0)
        if len(new):
            distinct, example = np.unique(words.hashes[new], return_index=True)
            pick = new[example]
            data = block.data.tobytes()
            self._learn(distinct, [data[s:e].decode("utf-8", "replace") for s, e in zip(words.starts[pick].tolist(), words.ends[pick].tolist())])
            at[new] = self._find(words.hashes[new])
        return at, words.first

    def _home(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(65 - len(self._slots).bit_length())).astype(np.int64)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The numbers of known words, -1 for others."""
        if not len(self._hashes):
            return np.full(len(hashes), -1, dtype=np.int32)
        slot = self._home(hashes)
        at = self._slots[slot]
        left = np.flatnonzero((self._hashes[at] != hashes) & (at >= 0))
        slot = slot[left]
        while len(left):
            slot = (slot + 1) % len(self._slots)
            at[left] = found = self._slots[slot]
            other = (self._hashes[found] != hashes[left]) & (found >= 0)
            left, slot = left[other], slot[other]
        return at

    def _place(self, numbers: np.ndarray) -> None:
        """Put known words into the first free slots from their hashes on."""
        slot = self._home(self._hashes[numbers])
        while len(numbers):
            free = self._slots[slot] < 0
            self._slots[slot[free]] = numbers[free]
            left = self._slots[slot] != numbers
            numbers, slot = numbers[left], (slot[left] + 1) % len(self._slots)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids = self._encode_words(words)
        lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        known = len(self._hashes)
        self._starts = np.concatenate((self._starts, len(self._ids) + np.cumsum(lengths) - lengths))
        self._ids = np.concatenate((self._ids, np.fromiter((i for x in ids for i in x), dtype=np.uint32, count=int(lengths.sum()))))
        self._hashes = np.concatenate((self._hashes, hashes))
        self._lengths = np.concatenate((self._lengths, lengths))
        if 2 * len(self._hashes) > len(self._slots):
            self._slots = np.full(2 << (2 * len(self._hashes)).bit_length(), -1, dtype=np.int32)
            known = 0
        self._place(np.arange(known, len(self._hashes), dtype=np.int32))

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Letters with or without closing punctuation go straight to the model, equal ones once; the tokenizer takes the rest."""
        out: list[list[int] | None] = []
        tokenize, names, parts = self._model.tokenize, self._byte_names, {"": []}
        for word in words:
            plain = _PLAIN.fullmatch(word.lower())
            if plain is None:
                out.append(None)
                continue
            letters, marks = plain.groups()
            if letters not in parts:
                parts[letters] = [t.id for t in tokenize(letters if letters.isascii() else letters.translate(names))]
            if marks not in parts:
                parts[marks] = [t.id for t in tokenize(marks)]
            out.append(parts[letters] + parts[marks] if marks else parts[letters])
        rest = [i for i, ids in enumerate(out) if ids is None]
        for i, encoding in zip(rest, self._tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)):
            out[i] = encoding.ids
        return out


def encode_texts(tokenizer: WordTokenizer, column: pa.Array, end_id: int):
    """Yield ``(row, ids)`` for every text of a column, ``end_id`` appended."""
    from tracklens.llm.textscan import text_blocks

    for block in text_blocks(column):
        ids, first = tokenizer.encode_block(block)
        for row in range(block.rows):
            out = np.empty(first[row + 1] - first[row] + 1, dtype=np.uint32)
            out[:-1] = ids[first[row]:first[row + 1]]
            out[-1] = end_id
            yield block.first + row, out
