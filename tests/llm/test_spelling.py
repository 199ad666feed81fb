"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from odd_texts import SCHEMA, odd_rows
from pyspark.sql import functions as F

from tracklens.llm import spelling


def _near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _variants(counts):
    out = {}
    for word, n in counts.items():
        near = [w for w in counts if _near(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 2 * n else None
        out[word] = [form, None, n, len(near), form and counts[form]]
    for word, row in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        row[1] = root
    return {(w, *row) for w, row in out.items()}


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(11)
    counts = {"".join(rng.choices("abé", k=rng.randint(1, 6))): rng.choice([3, 3, 6, 12, 13, 24, 48, 96]) for _ in range(400)}
    counts |= {"aaaa": 3, "aaaaa": 6, "aaaaaa": 12, "zzzzzzzz": 5}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(r) for r in spelling.spelling_variants(words).collect()} == _variants(counts)
    assert spelling.spelling_variants(words.where("false")).count() == 0


def test_words_of_whole_documents_are_counted(spark):
    more = [(300 + i, "Harbour HARBOUR harbour, harbor! Été", "en", "", "") for i in range(4)]
    rows = [*odd_rows(), *more]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("word", F.lit("clash")).withColumn("n", F.lit(1))
    fold = re.compile("[A-Z]")
    words = Counter(w for r in rows for w in re.findall("[A-Za-zÀ-ÿ]+", fold.sub(lambda m: m[0].lower(), r[1] or "")))
    want = _variants({w: n for w, n in words.items() if len(w) >= 5 and n >= 3})
    found = {tuple(r) for r in spelling.document_spellings(docs).collect()}
    assert found == want and ("harbor", "harbour", "harbour", 4, 1, 12) in found
