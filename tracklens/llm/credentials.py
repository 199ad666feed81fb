"""Find credentials in documents: exact patterns first, then literals that code or configuration assigns to a telling name.

Source code, JSON, YAML, INI, shell and XML all tie a name to a literal, so one
small lexer reads them alike and yields pairs of a name and the literals that
reach it.  A constant passed on under another name keeps its literal, so in
``K = "..."; login(password=K)`` the literal of ``K`` is the secret.  A literal
counts by how telling its name is and how hard it would be to guess.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["assign", "access", "hex", "literal"]
CERTAIN = 0.4

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# Texts without any of these hold neither a pattern's match nor a telling name that is given a value.
_CLUE = (
    r"AKIA[A-Z0-9]{16}|[0-9a-f]{24}|(?i:pass|pwd|secret|token|key|credential|auth|bearer)[\w$.-]*"
    r"""["'`\])]*\s*(?:[\w$.\[\]<>]+\s*)?[=:("'`>]"""
)

_TOKEN = re.compile(
    r"""<(?P<tag>[A-Za-z][\w.-]*)>(?P<inner>[^<>\n]*)</(?P=tag)>
    |(?<!\w)(?P<quote>["'`])(?P<text>(?:(?!(?P=quote))[^\\\n]|\\.)*)(?P=quote)
    |(?P<name>\$?\{?[A-Za-z_$][\w$]*(?:[.-][A-Za-z_$][\w$]*)*\}?)
    |(?P<sign>:=|=>|[=!<>]=+|[=:()\[\]+])
    |(?P<line>\n)
    |(?P<other>[^\s\w"'`=:()\[\]+]+|\S)""",
    re.VERBOSE | re.ASCII,
)
_BARE = re.compile(r"""[^\s"'`<>(){}\[\],;]+(?=[^\S\n]*(?:[#;][^\n]*)?(?:\n|\Z))""")
_GIVES = {"=", ":", ":=", "=>"}
_TYPES = {"str", "string", "char", "text", "bytes", "any", "object", "const", "optional"}

_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")
# How telling a word in a name is; "key" counts only beside one of the words that make it a secret one.
_TELLING = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "apikey": 1.0, "token": 0.9,
            "credential": 0.9, "credentials": 0.9, "pass": 0.8, "bearer": 0.8, "auth": 0.6}
_KEY_OF = {"api", "access", "private", "secret", "auth", "account", "master", "encryption", "signing", "client", "service"}
# Words that say that the value only describes a secret.
_ABOUT = {"count", "length", "size", "id", "name", "hint", "url", "uri", "path", "file", "field", "label", "type", "expiry",
          "public", "policy", "prompt", "min", "max", "regex", "pattern", "placeholder", "error", "message", "title", "column"}
_STAND_IN = re.compile(r"(?i)\$\{|\{\{|%[sd(]|<|example|placeholder|change_?me|your[_-]|dummy|x{4}|\*{3}|\.{3}")


class Literal(NamedTuple):
    start: int
    end: int
    text: str


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Matches of the exact patterns as kind, start and end, in the order of their starts, then kinds."""
    out = [(0, m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    out += [(kind, m.start(), m.end()) for kind, pattern in ((1, _ACCESS), (2, _HEX)) for m in pattern.finditer(text)]
    return sorted(out, key=lambda s: (s[1], s[0]))


def _tokens(text: str) -> list[tuple[str, str, int, int]]:
    """Kind, content and place of every token; the place of a quoted text is that of its inside."""
    out = []
    for m in _TOKEN.finditer(text):
        kind = m.lastgroup
        if m["tag"] is not None:  # an element is a name that is given the text inside
            out += [("name", m["tag"], *m.span("tag")), ("sign", "=", m.end("tag"), m.start("inner")), ("text", m["inner"], *m.span("inner"))]
        elif m["text"] is not None:
            out.append(("text", m["text"], *m.span("text")))
        else:
            out.append((kind, m[0], m.start(), m.end()))
    return out


def _target(tokens: list, at: int) -> str | None:
    """The name that the sign at ``at`` gives a value: ``name =``, ``"name":``, ``x["name"] =``, ``name: type =``."""
    at -= 1
    while at >= 0 and tokens[at][1] == "]" and tokens[at][0] == "sign":
        at -= 1
    if at < 0 or tokens[at][0] not in ("name", "text"):
        return None
    if tokens[at][1].lower() in _TYPES and at and (tokens[at - 1][0] == "name" or tokens[at - 1][1] == ":"):
        at -= 1 if tokens[at - 1][0] == "name" else 2
    return tokens[at][1] if at >= 0 and tokens[at][0] in ("name", "text") else None


def assignments(text: str) -> Iterator[tuple[str, list[Literal]]]:
    """Every name in ``text`` that is given literals, with those literals, directly or through constants set before."""
    tokens = _tokens(text)
    known: dict[str, list[Literal]] = {}
    for i, (kind, content, _, end) in enumerate(tokens):
        after = i + 1
        if kind == "sign" and content in _GIVES:
            name = _target(tokens, i)
        elif kind == "sign" and content == "(" and i and tokens[i - 1][0] == "name":  # setPassword("...")
            name = tokens[i - 1][1]
        elif kind == "name" and i and tokens[i - 1][1] == "define":  # #define NAME "..."
            name = content
        else:
            continue
        if name is None:
            continue
        found: list[Literal] = []
        while after < len(tokens):
            kind, value, a, b = tokens[after]
            if kind == "text":
                found.append(Literal(a, b, value))
            elif kind == "name" and value.strip("${}") in known:
                found += known[value.strip("${}")]
            elif value != "(" or kind != "sign":
                break
            else:
                after += 1
                continue
            if after + 2 < len(tokens) and tokens[after + 1][1] == "+":  # joined pieces all belong to the value
                after += 2
            else:
                break
        if not found and content in ("=", ":"):
            bare = _BARE.match(text, end + len(text[end:end + 80]) - len(text[end:end + 80].lstrip(" \t")))
            if bare:
                found = [Literal(bare.start(), bare.end(), bare[0])]
        if found:
            if content != "(":
                known[name] = found[:8]
            yield name, found


def name_score(name: str) -> float:
    """How surely a name denotes a secret, from 0 to 1."""
    words = [w.lower() for w in _WORD.findall(name)]
    score = max((_TELLING.get(w, 0.0) for w in words), default=0.0)
    if {"key", "keys"} & set(words) and _KEY_OF & set(words):
        score = max(score, 0.9)
    return score * (0.3 if _ABOUT & set(words) else 1.0)


def literal_score(value: str) -> float:
    """How hard a literal is to guess, from 0 to 1; stand-ins, sentences and very short values give 0."""
    if len(value) < 6 or re.search(r"\s", value) or _STAND_IN.search(value):
        return 0.0
    bits = sum(n * math.log2(len(value) / n) for n in Counter(value).values())
    plain = value.isalpha() and (value.islower() or value.istitle() or value.isupper())
    return min(1.0, bits / 32) * (0.3 if plain else 1.0)


def secret_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """The patterns' spans, and all spans: literals are added where no pattern matched."""
    base = pattern_spans(text)
    found = {(a, b) for name, literals in assignments(text) if (telling := name_score(name)) > 0
             for a, b, value in literals if telling * literal_score(value) >= CERTAIN}
    taken = _merged([(a, b) for _, a, b in base])
    starts = [a for a, _ in taken]
    free = []
    for a, b in sorted(found):
        before = bisect_left(starts, b) - 1
        if before < 0 or taken[before][1] <= a:
            free.append((3, a, b))
    return base, sorted([*base, *free], key=lambda s: (s[1], s[0]))


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a < out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


_SPANS = "array<struct<kind:string,start:long,end:long>>"


def scan_credentials(docs: DataFrame) -> DataFrame:
    """Credentials in ``doc_id, text``; other columns are ignored.

    Returns one row per input row: ``doc_id, base`` (the patterns' spans) and
    ``spans`` (all), in code points with exclusive ends, ordered by start and
    kind.  Null and empty texts have none; repeated rows and ids are judged one
    by one; an empty table gives no rows.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def listed(spans: list[tuple[int, int, int]]) -> list[dict]:
        return [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            base, spans = ([[] for _ in range(len(batch))] for _ in range(2))
            for row in pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(texts, _CLUE), False)).to_pylist():
                base[row], spans[row] = map(listed, secret_spans(texts[row].as_py()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(base, kind), pa.array(spans, kind)], ["doc_id", "base", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, base {_SPANS}, spans {_SPANS}")
