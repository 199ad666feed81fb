"""Ready-made corpus jobs, one function ``(spark, tables_dir) -> DataFrame`` each, over ``documents`` and its companions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm import credentials
from tracklens.llm.decontaminate import contamination
from tracklens.llm.langid import identify_languages, learn_languages
from tracklens.llm.licenses import known_licenses, scan_licenses
from tracklens.llm.packing import pack_documents
from tracklens.llm.pii import KINDS, learn_tagger, personal_data
from tracklens.llm.quality import assess_quality
from tracklens.llm.simhash import near_duplicates
from tracklens.llm.tokenfiles import read_token_files, write_token_files
from tracklens.llm.toxicity import learn_chain, rate_toxicity
from tracklens.llm.warc import archive_round_trip
from tracklens.session import fresh_dir, read_table


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled page as its archive record says after a round trip through compressed archives."""
    records = archive_round_trip(read_table(spark, tables_dir, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and line counts, base rules and the perplexity verdict of every document."""
    return assess_quality(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; ``held_out`` marks the rest."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    languages = learn_languages(docs.where(~held_out))
    return identify_languages(docs, languages).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document belong to passages of the benchmark, and a digest of the items found."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest id among its near-duplicates."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's token ids begin in the ordered corpus, as read back from its compressed files."""
    folder = fresh_dir(spark, "tokens")
    segments = write_token_files(read_table(spark, tables_dir, "documents"), folder)
    read = read_token_files(segments, folder)
    return read.select("doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), "ids_crc32")


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _counted(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def documents_with_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the exact patterns' matches in every document, and all spans found in it."""
    docs = read_table(spark, tables_dir, "documents")
    found = personal_data(docs, learn_tagger(docs))

    return found.select("doc_id", *map(_counted, KINDS), F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def documents_with_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the exact patterns' matches in every document, and all credentials found in it."""
    found = credentials.scan_credentials(read_table(spark, tables_dir, "documents"))
    counts = [_counted(kind) for kind in credentials.KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences whose text or notice each document carries."""
    return scan_licenses(read_table(spark, tables_dir, "documents"), known_licenses(spark))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the rated ones.

    The chain goes from coarse to grave: objectionable (toxic or of low quality), toxic, and severe (both).
    """
    docs, rated = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    toxic, poor = F.col("toxic") == 1, F.col("quality") == 0
    labels = rated.select("doc_id", (toxic | poor).cast("int").alias("objectionable"), toxic.cast("int").alias("toxic"), (toxic & poor).cast("int").alias("severe"))
    chances = rate_toxicity(docs, learn_chain(docs, labels, ["objectionable", "toxic", "severe"]))
    return chances.withColumn("is_toxic", F.col("p_toxic") >= 0.3)
