"""Exact deduplication with an index of live text digests behind cuckoo filters.

The index is a table dealt into buckets by digest. A bucket holds its stored keys (one row for each live digest, with
the largest document id and the number of copies) and one cuckoo filter over them. A digest that the filter doesn't
know is new and is inserted at once. One that it seems to know is verified against the bucket's stored keys, so a
chance agreement of fingerprints never merges two texts. A filter that overflows is rebuilt at twice the size from the
stored keys. Digests can be deleted again.
"""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INDEX_SCHEMA = "bucket int, digest binary, keep_id long, copies long, filter binary"
SLOTS = 4
MAX_MOVES = 200
KEYS_PER_BUCKET = 50_000
SALTS = 16


class CuckooFilter:
    """16-bit fingerprints in buckets of four; each has two possible buckets, so it can be found again and deleted."""

    def __init__(self, capacity: int = 64, table: bytes | None = None):
        if table is None:
            self.size = 1 << max(4, int(capacity / SLOTS / 0.8).bit_length())
            self.table = [0] * (self.size * SLOTS)
        else:
            self.table = np.frombuffer(table, np.uint16).tolist()
            self.size = len(self.table) // SLOTS
        self._random = random.Random(self.size)

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[8:10], "little") or 1
        first = int.from_bytes(digest[:8], "little") % self.size
        return mark, first, self._other(first, mark)

    def _other(self, place: int, mark: int) -> int:
        return place ^ (mark * 0x5BD1E995 % self.size)

    def __contains__(self, digest: bytes) -> bool:
        mark, a, b = self._places(digest)
        return mark in self.table[a * SLOTS : a * SLOTS + SLOTS] or mark in self.table[b * SLOTS : b * SLOTS + SLOTS]

    def _put(self, mark: int, place: int) -> bool:
        for i in range(place * SLOTS, place * SLOTS + SLOTS):
            if not self.table[i]:
                self.table[i] = mark
                return True
        return False

    def insert(self, digest: bytes) -> bool:
        """False if no free slot was found. The table has then lost a fingerprint and must be rebuilt."""
        mark, place, other = self._places(digest)
        if self._put(mark, place) or self._put(mark, other):
            return True
        for _ in range(MAX_MOVES):
            i = place * SLOTS + self._random.randrange(SLOTS)
            mark, self.table[i] = self.table[i], mark
            place = self._other(place, mark)
            if self._put(mark, place):
                return True
        return False

    def delete(self, digest: bytes) -> None:
        mark, a, b = self._places(digest)
        for place in (a, b):
            for i in range(place * SLOTS, place * SLOTS + SLOTS):
                if self.table[i] == mark:
                    self.table[i] = 0
                    return

    def to_bytes(self) -> bytes:
        return np.array(self.table, np.uint16).tobytes()


class _Bucket:
    """One bucket of the index while a task changes it."""

    def __init__(self, rows: pd.DataFrame):
        keys = rows[rows["digest"].notna()]
        self.stored = {d: [k, n] for d, k, n in zip(keys["digest"], keys["keep_id"], keys["copies"])}
        tables = rows["filter"].dropna()
        self.filter = CuckooFilter(table=tables.iloc[0]) if len(tables) else CuckooFilter()

    def insert(self, digest: bytes, doc_id: int, copies: int) -> None:
        if digest in self.filter and (entry := self.stored.get(digest)):
            entry[0], entry[1] = max(entry[0], doc_id), entry[1] + copies
            return
        self.stored[digest] = [doc_id, copies]
        if not self.filter.insert(digest):
            self._resize()

    def _resize(self) -> None:
        capacity = self.filter.size * SLOTS * 2
        while True:
            self.filter = CuckooFilter(capacity)
            if all(map(self.filter.insert, self.stored)):
                return
            capacity *= 2

    def delete(self, digest: bytes) -> None:
        if digest in self.filter and self.stored.pop(digest, None):
            self.filter.delete(digest)

    def rows(self, bucket: int) -> pd.DataFrame:
        keys = pd.DataFrame([(bucket, d, int(k), int(n), None) for d, (k, n) in self.stored.items()] +
                            [(bucket, None, None, None, self.filter.to_bytes())],
                            columns=["bucket", "digest", "keep_id", "copies", "filter"])
        return keys.astype({"bucket": "int32", "keep_id": "Int64", "copies": "Int64"})


def _changed(key: tuple, index: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    bucket = _Bucket(index)
    for digest in changes.loc[changes["copies"] == 0, "digest"]:
        bucket.delete(digest)
    added = changes[changes["copies"] > 0]
    for digest, doc_id, copies in zip(added["digest"], added["doc_id"], added["copies"]):
        bucket.insert(digest, doc_id, copies)
    return bucket.rows(key[0])


def text_digest(text: str = "text"):
    """SHA-256 of a text's UTF-8 bytes, in hexadecimal; NULL counts as the empty text."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def empty_index(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], INDEX_SCHEMA)


def _apply(index: DataFrame, changes: DataFrame, buckets: int) -> DataFrame:
    changes = changes.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int"))
    return index.groupBy("bucket").cogroup(changes.groupBy("bucket")).applyInPandas(_changed, INDEX_SCHEMA)


def insert_documents(index: DataFrame, docs: DataFrame, buckets: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The index after the documents' texts were inserted; `buckets` must stay the same over an index's life.

    Copies are counted within salted groups first, so a text that a third of all rows share reaches its bucket as at
    most SALTS rows.
    """
    one = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.unhex(text_digest(text)).alias("digest"))
    counted = one.groupBy("digest", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt")).agg(
        F.max("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
    return _apply(index, counted.select("digest", F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), "copies"), buckets)


def delete_texts(index: DataFrame, docs: DataFrame, buckets: int, text: str = "text") -> DataFrame:
    """The index without the digests of these texts, whatever number of copies they had. Unknown texts change nothing."""
    gone = docs.select(F.unhex(text_digest(text)).alias("digest")).distinct()
    return _apply(index, gone.select("digest", F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("copies")), buckets)


def live_digests(index: DataFrame) -> DataFrame:
    """One row for each live digest: digest, keep_id, copies."""
    return index.where("digest is not null").select("digest", "keep_id", "copies")


def exact_duplicates(docs: DataFrame, index: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document the largest id among equal texts, with the number of copies and whether this row stays.

    Texts are equal when identical; a NULL text equals the empty one. Returns doc_id, keep_id, group_size, kept and
    text_sha256; rows repeated in full are kept or dropped alike. An empty table gives an empty result.
    """
    if index is None:
        buckets = max(1, -(-docs.count() // KEYS_PER_BUCKET))
        index = insert_documents(empty_index(docs.sparkSession), docs, buckets, doc_id, text)
    own = docs.select(F.col(doc_id).alias("doc_id"), text_digest(text).alias("text_sha256"))
    live = live_digests(index).select(F.lower(F.hex("digest")).alias("text_sha256"), "keep_id", F.col("copies").alias("group_size"))
    return own.join(live, "text_sha256").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one row of each text, the one with the largest id. All columns stay as they are."""
    dropped = exact_duplicates(docs, doc_id=doc_id, text=text).where("not kept").select(F.col("doc_id").alias(doc_id))
    return docs.join(dropped, doc_id, "left_anti").select(*docs.columns)
