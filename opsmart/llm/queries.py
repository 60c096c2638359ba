"""Entry points over the tables of a data folder: each takes (spark, sf_dir) and returns a DataFrame."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import opsmart

from opsmart.llm import (
    exact_dedup, filter_audit, language_id, main_text, ngram_join, packing, pieces, pii, quality, repeats, url_rules, warc,
)
from opsmart.session import scratch_root, storage_root

CRAWL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def prepare(spark: SparkSession) -> None:
    """Give checkpoints a shared folder and send this package to executors where it isn't installed."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(storage_root(spark))
    if not any(path.endswith("opsmart.zip") for path in context.listFiles):
        home = os.path.dirname(os.path.dirname(os.path.abspath(opsmart.__file__)))
        context.addPyFile(shutil.make_archive(os.path.join(tempfile.mkdtemp(), "opsmart"), "zip", home, "opsmart"))


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """A table of the data folder."""
    prepare(spark)
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document of each group of identical texts stays."""
    return exact_dedup.exact_duplicates(table(spark, sf_dir, "documents"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether the crawl rules allow or block each page."""
    return url_rules.match_rules(table(spark, sf_dir, "pages"), spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality statistics and verdict of each document."""
    return quality.rate_documents(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in each document."""
    return pii.personal_data(table(spark, sf_dir, "documents"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's tokens stand in training sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, sf_dir, "documents"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The pages as found in WARC archives that were written from them."""
    archives = warc.write_archives(table(spark, sf_dir, "pages"), scratch_root(spark, "warc"))
    return warc.read_archives(archives, with_payload=False).select(
        warc.page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_of("refers_to").alias("refers_to"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles agree to nine tenths."""
    return ngram_join.similar_documents(table(spark, sf_dir, "documents"), width=3, percent=90)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of each page."""
    return main_text.extract_main_text(table(spark, sf_dir, "pages"))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's SentencePiece ids, with the digest of the text that they decode to."""
    return pieces.encode(table(spark, sf_dir, "documents"), with_text=True).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_ids"), F.sha2("text", 256).alias("text_sha256"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without byte strings of 200 bytes that occur elsewhere."""
    return repeats.without_repeats(table(spark, sf_dir, "documents")).drop("kept")


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each corpus filter removes from each source, in every order of the filters."""
    return filter_audit.audit_filters(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's language, learnt from three quarters of the documents; held_out marks the others."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = table(spark, sf_dir, "documents")
    found = language_id.identify_languages(docs, language_id.fit_language_model(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
