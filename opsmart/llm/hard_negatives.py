"""Hard negatives for contrastive training, by a vertical scan over the vectors' dimensions (BOND).

Vectors lie in blocks, with one array for each dimension. An anchor reads the dimensions of a block in the order of its
own largest components. What the unread ones can still add lies between two sums over their least and greatest values, so
the scores known so far rule out most rows, and later dimensions are read for the remaining ones only. Anchors and rows
meet in pairs of blocks of bounded size, and each task passes on a few rows for each anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsmart.llm.stored import stored

SCALE = 256
ROWS_IN_BLOCK = 4096
ANCHORS_IN_BLOCK = 512
FIRST_DIMENSIONS = 8
POSITIVES = NEGATIVES = 5
# A negative scores between these shares of the positive's score.
LEAST_PERCENT, MOST_PERCENT = 80, 100
# Blocks are large records: so many of them are read, joined and sent to Python at a time.
FEW_RECORDS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "4", "spark.sql.parquet.columnarReaderBatchSize": "4",
               "spark.sql.cartesianProductExec.buffer.in.memory.threshold": "64"}
ROWS_KEPT = 1 << 18


def usable_vectors(rows: DataFrame, row_id: str, vector: str, label: str) -> DataFrame:
    """id, label and whole-number vector of the rows that have a label and a vector of finite numbers."""
    finite = F.forall(F.col(vector), lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return rows.where(F.col(label).isNotNull() & F.col(vector).isNotNull() & finite).select(
        F.col(row_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.transform(F.col(vector), lambda x: F.floor(SCALE * x.cast("double")).cast("double")).alias("vector"))


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """The rows in records of at most `size`; every column is packed, `vector` with one array for each dimension."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), size):
                part = batch.slice(start, size)
                out = [part.column(name).to_numpy().tobytes() for name in ("id", "label")]
                for name in part.schema.names[2:]:
                    lengths = part.column(name).value_lengths().to_numpy()
                    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                    table = np.full((lengths.max(), len(part)), np.nan if name != "vector" else 0.0)
                    table[place, np.repeat(np.arange(len(part)), lengths)] = part.column(name).flatten().to_numpy()
                    out.append(table.tobytes())
                yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in out], part.schema.names)

    return rows.mapInArrow(packed, ", ".join(f"{name} binary" for name in rows.columns))


@dataclass
class Block:
    """Vectors by dimension, their least and greatest value in each, and where each label stands."""

    ids: np.ndarray
    labels: np.ndarray
    table: np.ndarray

    @classmethod
    def of(cls, ids: bytes, labels: bytes, vectors: bytes) -> Block:
        ids = np.frombuffer(ids, np.int64)
        return cls(ids, np.frombuffer(labels, np.int64), np.frombuffer(vectors).reshape(-1, len(ids)))

    def __post_init__(self):
        self.least, self.greatest = self.table.min(axis=1, initial=np.inf), self.table.max(axis=1, initial=-np.inf)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, alive: Callable) -> tuple[np.ndarray, np.ndarray]:
        """The rows that stay alive through all dimensions, with their scores.

        alive(low, high) tells from the bounds of each row's score which rows to read on.
        """
        width = min(len(anchor), len(self.table))
        anchor = anchor[:width]
        ends = np.sort([anchor * self.least[:width], anchor * self.greatest[:width]], axis=0)
        order = np.argsort(-np.abs(anchor), kind="stable")
        rest = ends.sum(axis=1)
        score, start, step = np.zeros(len(rows)), 0, FIRST_DIMENSIONS
        while start < width and len(rows):
            now = order[start : start + step]
            score = score + anchor[now] @ self.table[now[:, None], rows[None, :]]
            rest = rest - ends[:, now].sum(axis=1)
            keep = alive(score + rest[0], score + rest[1])
            rows, score = rows[keep], score[keep]
            start, step = start + step, 2 * step
        return rows, score


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _last_of(scores: np.ndarray, k: int) -> float:
    """The k-th highest score, below which no row is among the first k."""
    return np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf


def nearest_of_label(block: Block, anchor: Block, k: int) -> Iterator[tuple]:
    """anchor id, row id, score: each anchor's k best other rows of its label in the block."""
    places = {label: np.flatnonzero(block.labels == label) for label in np.unique(anchor.labels)}
    for i, (own, label) in enumerate(zip(anchor.ids, anchor.labels)):
        rows = places[label]
        rows, score = block.scan(anchor.table[:, i], rows[block.ids[rows] != own], lambda low, high: high >= _last_of(low, k))
        for j in _best(block.ids[rows], score, k):
            yield own, block.ids[rows[j]], score[j]


def negatives_in_window(block: Block, anchor: Block, positives: np.ndarray, k: int) -> Iterator[tuple]:
    """anchor id, place of the positive, row id, score: for each positive, the k best rows of other labels in its window."""
    places = {label: np.flatnonzero(block.labels != label) for label in np.unique(anchor.labels)}
    for i, (own, label) in enumerate(zip(anchor.ids, anchor.labels)):
        tops = positives[:, i][~np.isnan(positives[:, i])]
        floors, ceilings = LEAST_PERCENT * tops[:, None], MOST_PERCENT * tops[:, None]

        def alive(low, high):
            low, high = 100 * low, 100 * high
            wanted = (high >= floors) & (low <= ceilings)
            surely = (low >= floors) & (high <= ceilings)
            for j in np.flatnonzero(surely.sum(axis=1) >= k):
                wanted[j] &= high >= _last_of(low[surely[j]], k)
            return wanted.any(axis=0)

        rows, score = block.scan(anchor.table[:, i], places[label], alive)
        for j in range(len(tops)):
            inside = np.flatnonzero((100 * score >= floors[j]) & (100 * score <= ceilings[j]))
            for at in inside[_best(block.ids[rows[inside]], score[inside], k)]:
                yield own, j, block.ids[rows[at]], score[at]


def _first_of_groups(rows: np.ndarray, k: int) -> np.ndarray:
    """Of columns that end in row id and score, the k best in each group that the columns before name."""
    *group, ids, score = rows
    rows = rows[:, np.lexsort((ids, -score, *group))]
    starts = np.flatnonzero(np.append(True, (rows[:-2, 1:] != rows[:-2, :-1]).any(axis=0)))
    place = np.arange(rows.shape[1]) - np.repeat(starts, np.diff(np.append(starts, rows.shape[1])))
    return rows[:, place < k]


def _meet(blocks: DataFrame, anchors: DataFrame, find: Callable, schema: str, rank_by: list[str], k: int) -> DataFrame:
    """What `find` returns for all pairs of a block of rows and one of anchors: the first k in each group, with their rank.

    A task keeps the first k of its own pairs, and passes them on early if they are many.
    """
    named = anchors.select(*(F.col(name).alias(f"anchor_{name}") for name in anchors.columns))
    names = [part.split()[0] for part in schema.split(", ")]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, new, count = np.empty((len(names), 0), np.int64), [], 0
        for batch in batches:
            for pair in batch.to_pylist():
                block = Block.of(pair["id"], pair["label"], pair["vector"])
                anchor = Block.of(pair["anchor_id"], pair["anchor_label"], pair["anchor_vector"])
                columns = list(zip(*find(block, anchor, pair)))
                if columns:
                    new.append(np.array([np.array(c, np.int64) for c in columns]))
                    count += new[-1].shape[1]
                if count > ROWS_KEPT:
                    best, new, count = _first_of_groups(np.hstack([best, *new]), k), [], 0
                    if best.shape[1] > ROWS_KEPT:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best], names)
                        best = best[:, :0]
        if count or best.shape[1]:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in _first_of_groups(np.hstack([best, *new]), k)], names)

    first = Window.partitionBy(*rank_by).orderBy(F.desc("score"), "row_id")
    rows = blocks.crossJoin(named).mapInArrow(found, schema).withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
    spark = blocks.sparkSession
    before = {name: spark.conf.get(name) for name in FEW_RECORDS}
    try:
        for name, value in FEW_RECORDS.items():
            spark.conf.set(name, value)
        return stored(rows)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _in_full_blocks(rows: DataFrame, size: int) -> DataFrame:
    return rows.repartition(max(1, -(-rows.count() // size)))


def hard_negatives(rows: DataFrame, is_anchor: Column, row_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score for each anchor and each of its positives.

    A score is the inner product of the vectors in steps of 1/SCALE, rounded down. Positives are the anchor's best other
    rows of its label; negatives are the best rows of other labels that score from LEAST_PERCENT to MOST_PERCENT of the
    positive. Ties go to the smaller id. Labels are whole numbers. Rows without a label, or with a NULL, missing or
    endless component, take no part; short vectors end in zeros. Rows with the anchor's own id are not its positives. An
    anchor without positives, or a positive without negatives, gives no rows, nor does an empty table. Scores are exact
    up to 2**53. Other columns are ignored.
    """
    usable = usable_vectors(rows, row_id, vector, label)
    chosen = usable_vectors(rows.where(is_anchor), row_id, vector, label)
    anchors = stored(_in_full_blocks(chosen, ANCHORS_IN_BLOCK))
    blocks = stored(_blocks(usable, ROWS_IN_BLOCK), large_records=True)
    near = _meet(blocks, stored(_blocks(anchors, ANCHORS_IN_BLOCK), large_records=True), lambda block, anchor, _: nearest_of_label(block, anchor, positives),
                 "anchor_id long, row_id long, score long", ["anchor_id"], positives)
    tops = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "score"))), lambda x: x["score"].cast("double")).alias("tops"))
    windows = stored(_blocks(_in_full_blocks(anchors.join(tops, "id"), ANCHORS_IN_BLOCK), ANCHORS_IN_BLOCK), large_records=True)

    def in_window(block: Block, anchor: Block, pair: dict) -> Iterator[tuple]:
        return negatives_in_window(block, anchor, np.frombuffer(pair["anchor_tops"]).reshape(-1, len(anchor.ids)), negatives)

    far = _meet(blocks, windows, in_window, "anchor_id long, place long, row_id long, score long", ["anchor_id", "place"], negatives)
    return near.select("anchor_id", F.col("row_id").alias("positive_id"), (F.col("rank") - 1).cast("long").alias("place"),
                       F.col("score").alias("positive_score")).join(far, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
