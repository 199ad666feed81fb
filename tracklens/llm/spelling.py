"""Group spelling variants: words that differ by one inserted, deleted or replaced letter, and the form that each stands for.

A word and its end mark are written as a ring and cut open at every place.  The
letter before the cut then stands last, so two words that differ in just that
letter share all that comes before it, and a word that lacks the letter is what
they share.  Sorted, the variants around one edited letter lie next to each
other; such a group has at most one word per letter of the alphabet and one
without, however many words there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklens.llm.stored import stored

END = "$"
LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"


def letter_runs(text: Column) -> Column:
    """The words of a text as an array: longest runs of letters, only A-Z lower-cased.  A null text has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))


def count_words(words: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """``word, n`` of the words in column ``word`` that are long and frequent enough; one row in is one occurrence."""
    counts = words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= least_count)


def _cut_rings(words: DataFrame) -> DataFrame:
    """Each word under every key that its variants may share.

    ``whole`` entries are a ring cut open somewhere; the others leave out the
    ring's last letter.  ``lacks`` marks where leaving out the letter gives a
    word that counts as the shorter variant: of equal letters in a row only the
    first, or the same pair would count twice.
    """
    places = F.explode(F.sequence(F.lit(0), F.char_length("word"))).alias("at")
    cut = words.select("word", "own", places)
    after, before = F.expr("substring(word, at + 1)"), F.expr("substring(word, 1, at - 1)")
    letter, previous = F.expr("substring(word, at, 1)"), F.expr("substring(word, at - 1, 1)")
    entries = F.array(
        F.struct(F.concat(after, F.lit(END), F.expr("substring(word, 1, at)")).alias("key"), F.lit(True).alias("whole"), F.lit(False).alias("lacks")),
        F.struct(F.concat(after, F.lit(END), before).alias("key"), F.lit(False).alias("whole"), ((F.col("at") == 1) | (letter != previous)).alias("lacks")),
    )
    return cut.select("own", F.inline(F.when(F.col("at") > 0, entries).otherwise(F.slice(entries, 1, 1))))


def neighbours(words: DataFrame) -> DataFrame:
    """``word, n_near, best`` of those of ``words (word, n)`` that have near words.

    ``best`` is the near word of the largest ``n``, among equals the first in
    code-point order, as ``minus_n, word``.
    """
    group = Window.partitionBy("key").orderBy("own").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    scanned = _cut_rings(words.select("word", F.struct((-F.col("n")).alias("minus_n"), "word").alias("own"))).select(
        "own", "whole", "lacks", F.count("*").over(group).alias("members"), F.max("whole").over(group).alias("has_whole"),
        F.count_if("lacks").over(group).alias("longer"), F.first("own").over(group).alias("first"), F.nth_value("own", 2).over(group).alias("second"),
    ).where("members > 1")
    replaced = F.col("members") - F.when(F.col("has_whole") & ~F.col("lacks"), 2).otherwise(1)
    found = scanned.select(
        F.col("own.word").alias("word"), F.when(F.col("whole"), F.col("longer")).otherwise(replaced).alias("near"),
        F.when(F.col("first") == F.col("own"), F.col("second")).otherwise(F.col("first")).alias("best"))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def _with_roots(words: DataFrame) -> DataFrame:
    """Add ``root``: where a word's forms end.  Every round doubles the steps taken, until all have arrived."""
    linked = stored(words.where("form is not null").select("word", F.col("form").alias("root")), "spelling-links")
    while True:
        further = linked.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(linked.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-links")
        linked = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return words.join(linked, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """The form that each of ``words (word, n)`` is a variant of; ``word`` is unique and never null.

    Two words are near if one inserted, deleted or replaced character turns one
    into the other.  Returns per word ``word, form, root, n, n_near, form_n``:
    ``form`` is the near word of the largest ``n`` (the first in code-point
    order among equals) if that is at least ``times`` the word's own, else null;
    ``root`` follows forms to the last.  ``times`` is above 1, so forms never
    lead back.  An empty table gives no rows.
    """
    if times <= 1:
        raise ValueError("a form must be more frequent than its variant")
    near = words.select("word", "n").join(neighbours(words), "word", "left").withColumn("best_n", -F.col("best.minus_n"))
    better = F.col("best_n") >= times * F.col("n")
    named = stored(near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(better, F.col("best.word")).alias("form"), F.when(better, F.col("best_n")).alias("form_n")), "spelling-forms")
    return _with_roots(named).select("word", "form", "root", "n", "n_near", "form_n")


def document_spellings(docs: DataFrame, least_letters: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """Spelling variants among the words of ``docs (text)``: whole texts, null ones without words, repeated rows each counted."""
    words = docs.select(F.explode(letter_runs(F.col("text"))).alias("word"))
    return spelling_variants(stored(count_words(words, least_letters, least_count), "word-counts"), times)
