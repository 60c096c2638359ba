"""The language of a text, by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of one to three characters of labelled texts in a fixed number of buckets. The matrix of their
log-probabilities is small enough to broadcast. A text's score in a language is the sum of the entries that its own
n-grams meet, so only those are read.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONGEST = 3
MOST_BUCKETS, LEAST_BUCKETS = 1 << 16, 1 << 10
MODEL_CELLS = 1 << 24
TRAINING_TEXTS = 2000
SMOOTHING = 0.5
PIECE = 1 << 20
UNKNOWN = "und"
SPREAD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


@lru_cache(1)
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def _groups(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Runs of texts with about PIECE characters; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > PIECE:
            yield start, i
            start, size = i, 0
        size += len(text)
    if texts:
        yield start, len(texts)


def ngrams(texts: list[str], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the texts' n-grams, and where each text's begin (one more than texts); a long text comes in pieces.

    Letters count in lower case, and everything between two words is one space. No n-gram reaches into another text.
    """
    wrapped = [f" {text.lower()} " for text in texts]
    codes = np.frombuffer("".join(wrapped).encode("utf-32-le", "surrogatepass"), np.uint32)
    bounds = np.concatenate([[0], np.cumsum([len(text) for text in wrapped])])
    letter = letters()[codes]
    first = np.zeros(len(codes), bool)
    first[bounds[:-1]] = True
    keep = letter | first | np.concatenate([[True], letter[:-1]])
    bounds = np.concatenate([[0], np.cumsum(keep)])[bounds]
    codes = np.where(letter, codes, 32)[keep].astype(np.uint64)
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(codes))
    for start in range(0, len(codes), PIECE):
        stop = min(start + PIECE, len(codes))
        own = np.clip(bounds, start, stop) - start
        mixed = np.zeros(stop - start, np.uint64)
        for n in range(LONGEST):
            ahead = codes[start + n : stop + n]
            mixed[: len(ahead)] = (mixed[: len(ahead)] + ahead + np.uint64(n + 1)) * SPREAD[n]
            mixed ^= mixed >> np.uint64(29)
            inside = left[start:stop] > n
            yield (mixed[inside] % np.uint64(buckets)).astype(np.int64), np.concatenate([[0], np.cumsum(inside)])[own]


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # log-probabilities: language, bucket
    prior: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability; UNKNOWN and 0 for texts without a letter."""
        texts = [text or "" for text in texts]
        score, found = np.tile(self.prior, (len(texts), 1)), np.zeros(len(texts), bool)
        for start, stop in _groups(texts) if self.languages else ():
            found[start:stop] = [any(map(str.isalpha, text)) for text in texts[start:stop]]
            for bucket, bounds in ngrams(texts[start:stop], self.table.shape[1]):
                for language, row in enumerate(self.table):
                    total = np.concatenate([[0.0], np.cumsum(row[bucket], dtype=np.float64)])[bounds]
                    score[start:stop, language] += np.diff(total)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        best = score.argmax(axis=1)
        sure = 1 / np.exp(score - score.max(axis=1, keepdims=True)).sum(axis=1)
        return [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, found)], np.where(found, sure, 0.0)


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", texts_each: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from about `texts_each` whole texts of each language (all, if it has fewer).

    NULL texts and languages are left out. Buckets get fewer as languages get more, so that the model stays within
    MODEL_CELLS entries; more than MODEL_CELLS / LEAST_BUCKETS languages are an error.
    """
    usable = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    limit = MODEL_CELLS // LEAST_BUCKETS
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().limit(limit + 1).collect()}
    if len(sizes) > limit:
        raise ValueError(f"{lang} has more than {limit} values, too many for languages")
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, LEAST_BUCKETS)), np.zeros(0))
    buckets = MOST_BUCKETS
    while buckets * len(languages) > MODEL_CELLS:
        buckets //= 2
    share = usable.sparkSession.createDataFrame([(x, min(1.0, texts_each / sizes[x])) for x in languages], "lang string, share double")
    sample = usable.join(F.broadcast(share), "lang").where(F.rand(1) < F.col("share")).select("lang", "text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {x: i for i, x in enumerate(languages)}
        total = np.zeros(0, np.int64)
        for batch in batches:
            owner, texts = np.array([number[x] for x in batch.column(0).to_pylist()], np.int64), batch.column(1).to_pylist()
            for start, stop in _groups(texts):
                for bucket, bounds in ngrams(texts[start:stop], buckets):
                    at = np.repeat(owner[start:stop], np.diff(bounds)) * buckets + bucket
                    total = total if len(total) else np.zeros(len(languages) * buckets, np.int64)
                    np.add.at(total, at, 1)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    counts = sample.mapInArrow(counted, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    table = np.full(len(languages) * buckets, SMOOTHING)
    table[counts["cell"]] += counts["n"]
    table = table.reshape(len(languages), buckets)
    known = np.array([sizes[x] for x in languages], float)
    return LanguageModel(languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32), np.log(known / known.sum()))


def identify_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every whole text.

    A NULL text, or one without a letter, is `und` with score 0; so is every text if nothing was learnt. Equal texts get
    equal results, repeated rows come back repeated, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language, score = shared.value.predict(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(language, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        predicted, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, lang_pred string, score double")
