"""Canonical length-limited Huffman codes over integer ids, coded and decoded with array operations."""

from __future__ import annotations

import numpy as np

MAX_BITS = 18
BLOCK_IDS = 1024


def code_lengths(counts: np.ndarray, most: int = MAX_BITS) -> np.ndarray:
    """Bits per id that minimise the total size with no code over ``most`` bits; 0 for ids that never occur.

    Cheapest coins are packaged in pairs once per allowed bit; an id's code is as
    long as the number of rounds whose cheapest selection holds it.
    """
    used = np.flatnonzero(counts)
    out = np.zeros(len(counts), dtype=np.uint8)
    if len(used) < 2:
        out[used] = 1
        return out
    if len(used) > 1 << most:
        raise ValueError("too many ids for codes of this length")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.int64)
    rounds, coins = [], np.zeros(0, dtype=np.int64)
    for _ in range(most):
        both = np.concatenate((leaves, coins))
        sort = np.argsort(both, kind="stable")
        rounds.append(sort < len(leaves))
        both = both[sort]
        coins = both[:len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, taken = np.zeros(len(order), dtype=np.uint8), 2 * len(order) - 2
    for is_leaf in reversed(rounds):
        own = int(is_leaf[:taken].sum())
        lengths[:own] += 1
        taken = 2 * (taken - own)
    out[order] = lengths
    return out


class Code:
    """The canonical code of given lengths: shorter codes first, then smaller ids."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        used = np.flatnonzero(lengths)
        order = used[np.argsort(self.lengths[used], kind="stable")]
        widths = np.int64(1) << (MAX_BITS - self.lengths[order])
        starts = np.cumsum(widths) - widths
        self.codes = np.zeros(len(lengths), dtype=np.uint64)
        self.codes[order] = (starts >> (MAX_BITS - self.lengths[order])).astype(np.uint64)
        self.table = np.zeros(1 << MAX_BITS, dtype=np.int64)  # by the next bits: id and length of the code there
        filled = np.repeat(order << 5 | self.lengths[order], widths)
        self.table[:len(filled)] = filled

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids as a bit string in 64-bit words, and the bit offset of every block of ids."""
        length = self.lengths[ids]
        ends = np.cumsum(length)
        at = ends - length
        words = np.zeros((int(ends[-1]) >> 6) + 2 if len(ids) else 2, dtype=np.uint64)
        if len(ids):
            word, code = at >> 6, self.codes[ids]
            room = 64 - (at & 63) - length
            over = np.flatnonzero(room < 0)
            part = code << np.maximum(room, 0).astype(np.uint64)
            part[over] = code[over] >> (-room[over]).astype(np.uint64)
            first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            words[word[first]] = np.bitwise_or.reduceat(part, first)
            words[word[over] + 1] |= code[over] << (64 + room[over]).astype(np.uint64)
        return words, at[::BLOCK_IDS]

    def decode(self, words: np.ndarray, offsets: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` ids of a bit string; every block is decoded from its own offset, all at the same time."""
        out = np.zeros((len(offsets), BLOCK_IDS), dtype=np.uint32)
        at = offsets.astype(np.int64)
        for step in range(min(BLOCK_IDS, count)):
            if step == count - (len(offsets) - 1) * BLOCK_IDS:
                at = at[:-1]  # the last block may be short
                if not len(at):
                    break
            word, shift = at >> 6, (at & 63).astype(np.uint64)
            bits = words[word] << shift | words[word + 1] >> np.uint64(1) >> (np.uint64(63) - shift)
            entry = self.table[bits >> np.uint64(64 - MAX_BITS)]
            out[:len(at), step] = entry >> 5
            at = at + (entry & 31)
        return out.ravel()[:count]
