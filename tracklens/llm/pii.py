"""Find and mask personal data: exact patterns first, then a trained character tagger for what they miss.

The tagger learns from spans that the patterns mark in a bounded sample of the
documents, most of them rewritten in ways that no pattern matches: without the
plus sign, with other separators, with "at" and "dot" spelled out.  It reads whole
texts in overlapping windows, whose scores are joined before spans are decoded,
so a span may be of any length and lie across windows.
"""

from __future__ import annotations

import random
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklens.llm.tagger import PAD, Tagger, character_codes
from tracklens.llm.textscan import text_blocks
from tracklens.session import pass_fewer_rows

KINDS = ["email", "ip", "card", "phone"]
WINDOW = 96  # characters of a training window
STEP = 448  # characters that one window adds when a text is read
MARGIN = 32  # characters that it sees beyond them on both sides
WINDOWS_AT_ONCE = 512
NEAR = 40  # characters around a likely place that are decoded with it
LIKELY = 0.4  # mean lead of eight characters over "outside" from which they may belong to a span, in log units
CERTAIN = 3.0  # how much better than no span a span must fit, in log units

_AT_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_NUMERIC = re.compile(r"[0-9+][ ().0-9+-]*")  # wherever one of the next three can match
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_CLUE = np.zeros(256, dtype=bool)
_CLUE[[*range(48, 58), 64]] = True

Span = tuple[int, int, int]  # kind, start, end in code points


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _small_parts(text: str) -> bool:
    return all(len(p := part.lstrip("0")) <= 3 and int(p or "0") <= 255 for part in text.split("."))


def _is_card(text: str) -> bool:
    digits = _digits(text)
    if not 16 <= len(digits) <= 19:
        return False
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _is_phone(text: str) -> bool:
    return 8 <= len(_digits(text)) <= 15


_NUMBERS = [(1, _IP, _small_parts), (2, _CARD, _is_card), (3, _PHONE, _is_phone)]


def pattern_spans(text: str) -> list[Span]:
    """Spans of each kind's pattern, leftmost first and not overlapping within a kind; failed checks drop a match."""
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _AT_NAME:
            start -= 1
        found = _EMAIL.match(text, start) if start < at else None
        if found:
            out.append((0, start, found.end()))
            done = found.end()
        at = text.find("@", max(at + 1, done))
    for region in _NUMERIC.finditer(text):
        for kind, pattern, check in _NUMBERS:
            out += [(kind, m.start(), m.end()) for m in pattern.finditer(text, *region.span()) if check(m[0])]
    return sorted(out)


def _rewritten(kind: int, text: str, rng: random.Random) -> str:
    """A span in another spelling that people use, mostly one that no pattern matches."""
    if kind == 0:
        at, dot = rng.choice([(" (at) ", " (dot) "), (" at ", " dot "), (" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "."), (" AT ", " DOT "), (" @ ", ".")])
        name, _, host = text.partition("@")
        return name + at + host.replace(".", dot)
    if kind == 1:
        return text.replace(".", rng.choice(["[.]", " . ", "-", " dot "]))
    digits = _digits(text)
    if kind == 2:
        return rng.choice([".", "/", "  ", "_"]).join(digits[i:i + 4] for i in range(0, len(digits), 4))
    local = digits[-10:].rjust(10, "5")
    gap = rng.choice([" ", "-", "."])
    return rng.choice([f"({local[:3]}) {local[3:6]}-{local[6:]}", gap.join((local[:3], local[3:6], local[6:])), f"0{local[:3]}{gap}{local[3:6]}{gap}{local[6:]}",
                       f"00{digits}", f"0{local[:3]}/{local[3:]}"])


def _harmless(rng: random.Random) -> str:
    """A number or phrase that is no personal data though it looks a little like some."""
    a, b, c = rng.randint(1, 12), rng.randint(1, 28), rng.randint(1900, 2030)
    return rng.choice([f"{c}-{a:02}-{b:02}", f"{b}.{a}.{c}", f"{a}:{b:02}", f"{c}", f"{b}.{a:02}", f"{a},{b:02}0", f"v{a}.{b}.{a}", f"{b} - {b + a}", f"{a} {b:02}0 000",
                       f"${c}.{b:02}", "at home", "at the dot", "dot by dot", f"at {a}", f"({a})", f"{b} %", f"no. {c}{a}"])


def training_windows(text: str, seed: int) -> list[tuple[bytes, bytes]]:
    """Windows of a text with the tags of their characters: around up to four spans, most rewritten, and elsewhere."""
    rng, spans, out = random.Random(seed), pattern_spans(text), []
    free = [s for s in spans if not any(o is not s and o[1] < s[2] and s[1] < o[2] for o in spans)]
    places = [(kind, start, end) for kind, start, end in rng.sample(free, min(4, len(free)))]
    places += [(-1, at, at) for at in (rng.randrange(len(text) + 1) for _ in range(2))]
    for kind, start, end in places:
        found = text[start:end]
        piece = f" {_harmless(rng)} " if kind < 0 and rng.random() < 0.5 else found if kind < 0 or rng.random() < 0.3 else _rewritten(kind, found, rng)
        before = rng.randint(0, max(0, WINDOW - len(piece)))
        left, right = text[max(0, start - before):start], text[end:end + WINDOW]
        tags = np.zeros(len(left) + len(piece) + len(right), np.uint8)
        for other, a, b in spans:  # what else the patterns find in view
            for shift, low, high in ((len(left) - start, start - len(left), start), (len(left) + len(piece) - end, end, end + len(right))):
                if low <= a < b <= high:
                    tags[a + shift], tags[a + shift + 1:b + shift] = 2 * other + 1, 2 * other + 2
        if kind >= 0:
            tags[len(left)], tags[len(left) + 1:len(left) + len(piece)] = 2 * kind + 1, 2 * kind + 2
        codes = character_codes(left + piece + right)[:WINDOW]
        padded = np.zeros((2, WINDOW), np.uint8)
        padded[0, :len(codes)], padded[1, :len(codes)] = codes, tags[:WINDOW]
        out.append((padded[0].tobytes(), padded[1].tobytes()))
    return out


def learn_tagger(docs: DataFrame, sample_docs: int = 20_000, windows: int = 3000) -> Tagger:
    """Train on at most ``windows`` windows from about ``sample_docs`` documents, half of them with spans.

    Null and empty texts teach nothing; repeated windows count once.  Without
    any, the tagger finds nothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [w for text in batch.column(0).to_pylist() for w in training_windows(text, zlib.crc32(text[:1000].encode()))]
            codes, tags = zip(*made) if made else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(codes, pa.binary()), pa.array(tags, pa.binary()), pa.array([any(t) for t in tags], pa.bool_())],
                                             ["codes", "tags", "spans"])

    share = F.lit(float(sample_docs) * (1 << 30) / max(1, docs.count()))
    sample = docs.where(F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1 << 30)) < share).where("text <> ''").select("text")
    made = sample.mapInArrow(run, "codes binary, tags binary, spans boolean").distinct()
    first = Window.partitionBy("spans").orderBy(F.xxhash64("codes"), "codes", "tags")
    rows = made.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= windows // 2).orderBy("spans", "nth").collect()
    tagger = Tagger(len(KINDS))
    if any(r.spans for r in rows):
        codes, tags = (np.frombuffer(b"".join(bytes(r[c]) for r in rows), np.uint8).reshape(-1, WINDOW) for c in (0, 1))
        tagger.fit(codes, tags.astype(np.int64), epochs=8)
    else:
        tagger.weights["bias"][0] = 100
    return tagger


def _likely(tagger: Tagger, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all characters in or near a possible span, and their scores; every character is read."""
    places, kept = [np.zeros(0, np.int64)], [np.zeros((0, tagger.tags), np.float32)]
    padded = np.full(len(codes) + STEP + 2 * MARGIN, PAD, np.uint8)
    padded[MARGIN:MARGIN + len(codes)] = codes
    starts = np.arange(0, len(codes), STEP)
    for at in range(0, len(starts), WINDOWS_AT_ONCE):
        first = int(starts[at])
        cut = padded[starts[at:at + WINDOWS_AT_ONCE, None] + np.arange(STEP + 2 * MARGIN)]
        scores = tagger.scores(cut)[:, MARGIN:MARGIN + STEP].reshape(-1, tagger.tags)[:len(codes) - first]
        lead = np.cumsum(np.pad(scores[:, 1:].max(axis=1) - scores[:, 0], (8, 0)), dtype=float)
        likely = np.flatnonzero(lead[8:] - lead[:-8] > 8 * LIKELY)
        change = np.zeros(len(scores) + 1, np.int64)
        np.add.at(change, np.maximum(likely - NEAR, 0), 1)
        np.add.at(change, np.minimum(likely + NEAR + 1, len(scores)), -1)
        near = np.flatnonzero((np.cumsum(change[:-1]) > 0) & (codes[first:first + len(scores)] != PAD))
        places.append(near + first)
        kept.append(scores[near])
    return np.concatenate(places), np.concatenate(kept)


def tagged_spans(tagger: Tagger, codes: np.ndarray) -> list[Span]:
    """Spans that the tagger finds in a sequence of character codes; none reaches over padding."""
    places, scores = _likely(tagger, codes)
    borders = np.flatnonzero(np.diff(places, prepend=-2) > 1)
    sizes = np.diff(np.append(borders, len(places)))
    out = []
    for width in np.unique(np.ceil(np.log2(np.maximum(sizes, 1)))):  # stretches of similar length are decoded together
        own = np.flatnonzero(np.ceil(np.log2(np.maximum(sizes, 1))) == width)
        longest = int(sizes[own].max())
        for part in np.array_split(own, -(-len(own) * longest // (1 << 18))):
            inside = np.arange(longest) < sizes[part, None]
            table = np.full((len(part), longest, tagger.tags), -1e4, np.float32)
            table[:, :, 0] = 0
            table[inside] = scores[(borders[part, None] + np.arange(longest))[inside]]
            tags = tagger.decode(table)
            before = np.pad(tags, ((0, 0), (1, 0)))[:, :-1]
            lead = np.take_along_axis(table, tags[:, :, None], 2)[:, :, 0] - table[:, :, 0] + tagger.weights["move"][before, tags] - tagger.weights["move"][0, 0]
            for row, start in zip(*(x.tolist() for x in np.nonzero(tags % 2))):
                tag, end = int(tags[row, start]), start + 1
                while end < longest and tags[row, end] == tag + 1:
                    end += 1
                if lead[row, start:end + 1].sum() >= CERTAIN:  # the step back to "outside" belongs to it
                    first = int(places[borders[part[row]]])
                    out.append((tag // 2, first + start, first + end))
    return sorted(out)


def _with_free(base: list[Span], found: list[Span]) -> list[Span]:
    """The patterns' spans, and those of the tagger's that overlap none of them."""
    taken = sorted((s, e) for _, s, e in base)
    reach = np.maximum.accumulate([e for _, e in taken]).tolist() if taken else []
    begins = [s for s, _ in taken]
    free = [span for span in found if not (before := bisect_right(begins, span[2] - 1)) or reach[before - 1] <= span[1]]
    return sorted([*base, *free])


def _batch_spans(column: pa.Array, tagger: Tagger) -> dict[int, tuple[list[Span], list[Span], str]]:
    """The patterns' spans, all spans and the text of each row that has any."""
    out = {}
    for block in text_blocks(column, 1 << 20):
        clues = np.diff(np.concatenate(([0], np.cumsum(_CLUE[block.data])))[block.offsets])
        ends = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))[block.offsets]
        codes = np.insert(character_codes(block.data.tobytes().decode("utf-8")), ends[1:-1], PAD)  # padding keeps texts apart
        begins = ends[:-1] + np.arange(block.rows)
        found: dict[int, list[Span]] = {}
        for kind, start, end in tagged_spans(tagger, codes):
            row = int(np.searchsorted(begins, start, side="right")) - 1
            found.setdefault(row, []).append((kind, start - int(begins[row]), end - int(begins[row])))
        for row in sorted({*np.flatnonzero(clues).tolist(), *found}):
            text = block.text(row).decode("utf-8")
            base = pattern_spans(text) if clues[row] else []
            if base or row in found:
                out[block.first + row] = (base, _with_free(base, found.get(row, [])), text)
    return out


_SPANS = "array<struct<kind:string,start:long,end:long>>"


def personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Personal data in ``doc_id, text``; other columns are ignored.

    Returns ``doc_id, base`` (the patterns' spans) and ``spans`` (all), each
    sorted by kind and start, in code points with exclusive ends.  A null or
    empty text has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _batch_spans(batch.column(1), shared.value)
            lists = [[[{"kind": KINDS[k], "start": s, "end": e} for k, s, e in found[row][which]] if row in found else [] for row in range(len(batch))] for which in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, kind) for x in lists)], ["doc_id", "base", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, base {_SPANS}, spans {_SPANS}")


def _masked(text: str, spans: list[Span]) -> str:
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in brackets; all else stays as it is.

    Where spans overlap, the first counts, and of those that begin together the
    longest.  Null and empty texts stay; repeated rows are masked alike.
    """
    pass_fewer_rows(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            column = batch.column(at)
            changed = {row: _masked(text, spans) for row, (_, spans, text) in _batch_spans(column, shared.value).items() if spans}
            if changed:
                column = pa.array([changed.get(i, t) for i, t in enumerate(column.to_pylist())], column.type)
            yield pa.RecordBatch.from_arrays([column if i == at else c for i, c in enumerate(batch.columns)], schema=batch.schema)

    return docs.mapInArrow(run, docs.schema)
