"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsmart.llm import exact_dedup, ngram_join, packing, pii, quality
from opsmart.llm.queries import prepare, table
from opsmart.session import scratch_root


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    prepare(spark)
    return quality.keep_good_documents(docs, table(spark, sf_dir, "labels"))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    prepare(spark)
    return exact_dedup.drop_exact_duplicates(docs)


def distinct_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles agree to four fifths."""
    prepare(spark)
    return ngram_join.one_of_each_group(docs, width=5, percent=80)


def redacted_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    prepare(spark)
    return pii.redact(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place them, with their token ids, in sequences of 4096 tokens."""
    prepare(spark)
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("quality rules", good_documents),
    ("exact dedup", distinct_texts),
    ("n-gram Jaccard join", distinct_content),
    ("personal data", redacted_texts),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each written as Parquet and read again by the next."""
    docs = table(spark, sf_dir, "documents")
    folder = scratch_root(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
