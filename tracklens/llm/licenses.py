"""Find licence texts and notices by the digest of their canonical wording, with Spark's own functions only.

Case, punctuation, comment marks, line breaks, copyright lines and equivalent
spellings don't count.  A licence is found as a whole document, as a run of
paragraphs within one, or as a notice on a line of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklens.functions.joins import bounded_broadcast

# Files "<licence>.txt" hold full texts, "<licence> notice.txt" the headers that grant them.
TEXTS = Path(__file__).parent / "license_texts"
# How notices name the licences.
NAMES = [
    ("MIT", "the MIT License"), ("Apache-2.0", "the Apache License, Version 2.0"), ("Apache-2.0", "the Apache License 2.0"),
    ("GPL-2.0", "the GNU General Public License, version 2"), ("GPL-3.0", "the GNU General Public License, version 3"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1"), ("LGPL-3.0", "the GNU Lesser General Public License, version 3"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0"), ("BSD-2-Clause", "the 2-Clause BSD License"), ("BSD-3-Clause", "the 3-Clause BSD License"),
    ("ISC", "the ISC License"), ("Zlib", "the zlib License"), ("CC0-1.0", "CC0 1.0"), ("CC-BY-4.0", "CC BY 4.0"), ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"), ("CC-BY-ND-4.0", "CC BY-ND 4.0"), ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"), ("CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0"),
]
NOTICES = ["Licensed under {}", "Released under {}", "Distributed under {}", "Available under {}", "This work is licensed under {}",
           "This project is licensed under {}", "This software is licensed under {}"]
# Spellings that mean the same.
EQUIVALENT = [("licence", "license"), ("sub license", "sublicense"), ("non infringement", "noninfringement"), ("organisation", "organization"),
              ("acknowledgement", "acknowledgment"), ("https", "http")]

_COPYRIGHT = (
    r"(?im)^[^\p{L}\p{N}\n]*(?:(?:copyright\b|\(c\)|©)[^\n]*(?:\b(?:19|20)[0-9]{2}\b|\[yyyy\]|<year>)[^\n]*"
    r"|copyright\s*(?:\(c\)|©)[^\n]*|all rights reserved[^\p{L}\p{N}\n]*)$"
)
_END = "END OF TERMS AND CONDITIONS"


def canonical(text: Column) -> Column:
    """A text in lower case and one spelling, without punctuation and copyright lines; lines stay, words have one space between."""
    out = F.lower(F.regexp_replace(text, _COPYRIGHT, "-"))
    out = F.regexp_replace(F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " "), " ?\n ?", "\n")
    for variant, usual in EQUIVALENT:
        out = F.replace(out, F.lit(variant), F.lit(usual))
    return F.btrim(out, F.lit(" \n"))


def _variants(text: str) -> Iterator[str]:
    """A licence as given, without its heading, and each without what may follow the terms."""
    heading, _, rest = text.strip().partition("\n\n")
    for form in (text, rest) if rest and len(heading.split()) < 15 else (text,):
        yield form
        if _END in form:
            yield form[:form.index(_END) + len(_END)]
            yield form[:form.index(_END)]


def known_licenses(spark: SparkSession) -> DataFrame:
    """The built-in licence texts, headers and notices as ``license, text``."""
    rows = [(path.stem.split()[0], form) for path in sorted(TEXTS.glob("*.txt")) for form in _variants(path.read_text("utf-8"))]
    rows += [(license, notice.format(name)) for license, name in NAMES for notice in NOTICES]
    rows += [(license, f"SPDX-License-Identifier: {license}") for license in sorted({license for license, _ in rows})]
    return spark.createDataFrame(rows, "license string, text string")


def _digest(words: Column) -> Column:
    return F.sha2(F.replace(words, F.lit("\n"), F.lit(" ")), 256)


def _parts(texts: DataFrame) -> DataFrame:
    """``texts`` with ``digest, place`` of each part instead of ``text``: the whole (-1), paragraphs (from 0) and lines (-2)."""
    worded = texts.withColumn("text", canonical(F.coalesce("text", F.lit("")))).where("text <> ''")

    def listed(separator: str, place) -> Column:
        parts = F.filter(F.split(F.col("text"), separator), lambda x: x != "")
        return F.transform(parts, lambda x, i: F.struct(_digest(x).alias("digest"), place(i).alias("place")))

    whole = F.struct(_digest(F.regexp_replace("text", "\n+", " ")).alias("digest"), F.lit(-1).alias("place"))
    parts = F.concat(F.array(whole), listed("\n\n+", lambda i: i), listed("\n", lambda _: F.lit(-2)))
    return worded.select(*(c for c in texts.columns if c != "text"), F.inline(parts))


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Which licences ``doc_id, text`` carries: as its whole text, as consecutive paragraphs, or as a line of its own.

    ``known`` has ``license, text``.  Returns one row per input row: ``doc_id,
    licenses`` (sorted names) and ``whole_text`` (whether the text is nothing but
    a licence).  Null and empty texts have none; rows that repeat an id share
    their findings, and a null id has none.  Other columns are ignored.
    """
    wanted = _parts(known.select("license", F.xxhash64("license", "text").alias("form"), "text")).where("place >= -1").distinct()
    size = F.when(F.col("place") < 0, 1).otherwise(F.max("place").over(Window.partitionBy("form")) + 1)
    wanted = wanted.select("license", "form", "digest", F.col("place").alias("nth"), size.alias("parts"))
    read = _parts(docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("own"), "text"))
    alike = (F.col("place") == F.col("nth")) | (F.col("place") >= 0) & (F.col("nth") >= 0) | (F.col("place") == -2) & (F.col("parts") == 1) & (F.col("nth") == 0)
    met = read.join(bounded_broadcast(wanted), "digest").where(alike)
    runs = met.groupBy("doc_id", "own", "license", "form", "parts", (F.col("place") - F.col("nth")).alias("shift"), (F.col("nth") < 0).alias("whole"))
    whole_runs = runs.agg(F.count_distinct("nth").alias("n")).where(F.col("n") == F.col("parts"))
    found = whole_runs.groupBy("doc_id").agg(F.sort_array(F.collect_set("license")).alias("licenses"), F.max("whole").alias("whole_text"))
    none = F.expr("cast(array() as array<string>)")
    return docs.select(F.col("doc_id").cast("long")).join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("licenses", none).alias("licenses"), F.coalesce("whole_text", F.lit(False)).alias("whole_text")
    )
