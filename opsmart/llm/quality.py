"""Quality rules with an isolation forest over the documents' rule statistics.

Fixed rules reject documents that are too short or mostly repetition. Beyond them, a forest of random splits over
ratios of the same statistics tells how soon a document is set apart from the others: junk needs few splits. The score
from which a document counts as junk is calibrated on labelled rows, so that nearly all good ones stay.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmart.llm.textarrays import RollingHash, mixed, per_text, short_batches, text_slices, windows, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SAMPLE_ROWS = 8192
SCORE_STEPS = 1000
GOOD_ROWS_LOST = 0.002

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks")
SYMBOLS, UPPER, MARKS = (np.isin(np.arange(256), np.frombuffer(x, np.uint8)) for x in (
    b"#*$%&|<>", bytes(range(65, 91)), b"!?|;/\\_+~^"))


def text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """The rule statistics of each text; a NULL or empty text has zeros."""
    parts: list[list[np.ndarray]] = []
    for part in text_slices(column):
        starts, ends, first = words(part)
        n, rolling = len(part.offsets) - 1, RollingHash(part.data)
        chars = np.zeros(len(part.data) + 1, np.int64)
        np.cumsum((part.data & 0xC0) != 0x80, out=chars[1:])
        in_words = np.zeros(len(starts) + 1, np.int64)
        np.cumsum(chars[ends] - chars[starts], out=in_words[1:])
        found, at = windows(rolling.of(starts, ends), first, 3)
        owner = np.repeat(np.arange(n, dtype=np.uint64), np.diff(first))
        _, same, times = np.unique(mixed(found ^ mixed(owner[at] + np.uint64(1))), return_inverse=True, return_counts=True)
        again, repeated = at[times[same] > 1], np.zeros(len(starts), bool)
        for i in range(3):
            repeated[again + i] = True
        parts.append([np.diff(first), in_words[first[1:]] - in_words[first[:-1]], per_text(SYMBOLS[part.data], part.offsets),
                      _repeated_lines(part, rolling, starts), per_text(repeated, first), *(per_text(x[part.data], part.offsets) for x in (UPPER, MARKS))])
    return {k: np.concatenate([p[i] for p in parts]).astype(np.int64) if parts else np.empty(0, np.int64) for i, k in enumerate(COUNTS)}


def _repeated_lines(part, rolling: RollingHash, word_starts: np.ndarray) -> np.ndarray:
    """Of each text, the lines with a word that equal an earlier line."""
    breaks = np.flatnonzero(part.data == 10)
    starts = np.unique(np.concatenate([part.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(part.data)]
    ends = np.append(starts[1:], len(part.data))
    ends = ends - np.isin(ends - 1, breaks)
    worded = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends = starts[worded], ends[worded]
    owner = np.searchsorted(part.offsets, starts, "right") - 1
    keys = mixed(rolling.of(starts, ends) ^ mixed(owner.astype(np.uint64) + np.uint64(1)))
    n = len(part.offsets) - 1
    return np.bincount(owner, minlength=n) - np.bincount(owner[np.unique(keys, return_index=True)[1]], minlength=n)


def _features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Shares in tenths, so that neither a text's length nor a stray token sets it apart."""
    n, chars = (np.maximum(counts[k], 1) for k in ("n_words", "word_chars"))
    shares = np.column_stack([counts["n_symbols"] / n, counts["n_marks"] / n, counts["n_upper"] / chars])
    return np.floor(np.minimum(shares, 1) * 10) / 10


def _mean_depth(n: np.ndarray | int) -> np.ndarray:
    """Mean depth at which a search in a random binary tree over n rows ends."""
    n = np.asarray(n, float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / np.maximum(n, 1), n - 1).clip(0)


@dataclass
class IsolationForest:
    """Complete binary trees in arrays: split feature (-1 at a leaf), split value, path length at a leaf."""

    feature: np.ndarray
    value: np.ndarray
    length: np.ndarray
    rows: int

    @classmethod
    def fit(cls, data: np.ndarray, trees: int = 100, rows: int = 256, seed: int = 1) -> IsolationForest:
        rng, rows = np.random.default_rng(seed), min(rows, len(data))
        depth = max(1, math.ceil(math.log2(max(rows, 2))))
        size = 2 ** (depth + 1) - 1
        feature, value, length = np.full((trees, size), -1), np.zeros((trees, size)), np.zeros((trees, size))
        for t in range(trees):
            todo = [(0, 0, data[rng.choice(len(data), rows, replace=False)])]
            while todo:
                node, level, own = todo.pop()
                spread = np.flatnonzero(np.ptp(own, axis=0) > 0) if len(own) > 1 else []
                if level == depth or not len(spread):
                    length[t, node] = level + _mean_depth(len(own))
                    continue
                f = feature[t, node] = rng.choice(spread)
                v = value[t, node] = rng.uniform(own[:, f].min(), own[:, f].max())
                high = own[:, f] > v
                todo += [(2 * node + 1, level + 1, own[~high]), (2 * node + 2, level + 1, own[high])]
        return cls(feature, value, length, rows)

    def score(self, data: np.ndarray) -> np.ndarray:
        """Near 1 for rows that few splits set apart, under 0.5 for ordinary ones."""
        total, every = np.zeros(len(data)), np.arange(len(data))
        for feature, value, length in zip(self.feature, self.value, self.length):
            node = np.zeros(len(data), np.int64)
            while (inner := feature[node] >= 0).any():
                high = data[every, feature[node]] > value[node]
                node = np.where(inner, 2 * node + 1 + high, node)
            total += length[node]
        return 2 ** (-total / len(self.feature) / max(float(_mean_depth(self.rows)), 1e-9))


@dataclass
class QualityModel:
    forest: IsolationForest | None
    threshold: float

    def judge(self, counts: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text: rejected by the fixed rules, anomaly score, kept."""
        failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])
        score = self.forest.score(_features(counts)) if self.forest else np.zeros(len(failed))
        return failed, score, ~failed & (score < self.threshold)


def document_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and the rule statistics of every whole text."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = text_counts(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, counts.values())], ["doc_id", *counts])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        measured, "doc_id long, " + ", ".join(f"{k} long" for k in COUNTS))


def _with_score(statistics: DataFrame, model: QualityModel) -> DataFrame:
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            failed, score, kept = model.judge({k: batch.column(k).to_numpy() for k in COUNTS})
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(failed), pa.array(score), pa.array(kept)],
                                             [*batch.schema.names, "base_failed", "score", "kept"])

    return statistics.mapInArrow(scored, f"doc_id long, {', '.join(f'{k} long' for k in COUNTS)}, base_failed boolean, score double, kept boolean")


def fit_quality_model(statistics: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Grow the forest on about `sample_rows` documents and calibrate the threshold on all labelled ones.

    labels: doc_id, quality (1 good, 0 bad). The threshold is the one that rejects most bad rows beyond the good ones
    that it rejects, among those that lose at most GOOD_ROWS_LOST of the good rows; of equally good ones, the middle. Without labels or documents, only
    the fixed rules decide.
    """
    usable = statistics.where(F.col("n_words") >= MIN_WORDS)
    share = min(1.0, sample_rows / max(usable.count(), 1))
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))).toPandas()
    if len(sample) < 2:
        return QualityModel(None, math.inf)
    forest = IsolationForest.fit(_features({k: sample[k].to_numpy() for k in COUNTS}))
    known = _with_score(usable, QualityModel(forest, math.inf)).where("not base_failed").join(
        labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
    tally = known.groupBy(F.floor(F.col("score") * SCORE_STEPS).cast("int").alias("step")).agg(
        F.sum((F.col("quality") > 0).cast("long")).alias("good"), F.count(F.lit(1)).alias("rows")).toPandas()
    good, bad = np.zeros(SCORE_STEPS + 2), np.zeros(SCORE_STEPS + 2)
    good[tally["step"]], bad[tally["step"]] = tally["good"], tally["rows"] - tally["good"]
    lost, caught = good[::-1].cumsum()[::-1], bad[::-1].cumsum()[::-1]
    gain = np.where(lost <= GOOD_ROWS_LOST * good.sum(), caught - lost, -1)
    best = np.flatnonzero(gain == gain.max())
    return QualityModel(forest, (best[0] + best[-1]) / 2 / SCORE_STEPS if gain.max() > 0 else math.inf)


def rate_documents(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Statistics, fixed-rule failure, anomaly score and verdict of every document; a NULL text has no words."""
    statistics = document_statistics(docs, doc_id, text).checkpoint()
    return _with_score(statistics, fit_quality_model(statistics, labels))


def keep_good_documents(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that the rules and the forest keep, with all their columns. Texts are not shuffled."""
    model = fit_quality_model(document_statistics(docs, doc_id, text).checkpoint(), labels)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches):
            yield batch.filter(pa.array(model.judge(text_counts(batch.column(text)))[2]))

    return docs.mapInArrow(kept, docs.schema)
