"""Removal of long byte strings that occur more than once, with a geometric family of sparse suffix indexes.

Every string of LENGTH bytes holds an anchor: the place in it where the hash of the next ANCHOR_BYTES bytes is least.
Equal strings have their anchors at the same place, so it's enough to index the suffixes that begin at anchors. A level
of the index is a table of them, each with the run of strings that it stands for. Levels are scanned together in the
order of their fingerprints, in which equal beginnings are neighbours:

* two equal runs: every string of the run is repeated;
* equal anchors in different runs: where a repeat begins or ends. Only there, single strings are compared.

A new batch of documents becomes a level of its own; levels of about equal size merge, so that there are few.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmart.llm.idfilter import IdFilter
from opsmart.llm.textarrays import RollingHash, TextSlice, mixed, text_slices

LENGTH = 200
ANCHOR_BYTES = 100
POSITION_BITS = 31
SUFFIXES = "anchor long, run long, doc_id long, start int, stop int"


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` values in a row."""
    size = -(-len(values) // width) * width
    blocks = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def suffixes(part: TextSlice, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Anchor hash, run hash, text index, and the first and last start of the run's strings in the text."""
    size = np.diff(part.offsets)
    if not len(size) or size.max() < length:
        return tuple(np.empty(0, kind) for kind in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    width = length // 2 if length < 2 * ANCHOR_BYTES else ANCHOR_BYTES
    rolling = RollingHash(part.data)
    hashes = rolling.fixed(width)
    mask = np.uint64((1 << POSITION_BITS) - 1)
    least = _least_in_windows((hashes & ~mask) | np.arange(len(hashes), dtype=np.uint64), length - width + 1)
    anchor = (least & mask).astype(np.int64)
    change = np.zeros(len(part.data) + 1, np.int8)
    whole = size >= length
    np.add.at(change, part.offsets[:-1][whole], 1)
    np.add.at(change, part.offsets[1:][whole] - length + 1, -1)
    inside = np.cumsum(change, dtype=np.int8)[: len(anchor)].astype(bool)
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (anchor[1:] != anchor[:-1])
    first = np.flatnonzero(new)
    old = inside.copy()
    old[:-1] &= ~inside[1:] | (anchor[1:] != anchor[:-1])
    last, at = np.flatnonzero(old), anchor[first]
    run = mixed(rolling.of(first, last + length) + (at - first).astype(np.uint64))
    text = np.searchsorted(part.offsets, first, "right") - 1
    return hashes[at], run, text, first - part.offsets[text], last - part.offsets[text]


def index_level(docs: DataFrame) -> DataFrame:
    """The sampled suffixes of documents (doc_id, text)."""
    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for part in text_slices(batch.column(1)):
                anchor, run, text, first, last = suffixes(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(run.view(np.int64)), pa.array(ids[part.start + text]),
                     pa.array(first, pa.int32()), pa.array(last, pa.int32())], ["anchor", "run", "doc_id", "start", "stop"])

    return docs.mapInArrow(sampled, SUFFIXES)


@dataclass
class RepeatIndex:
    """Levels of sampled suffixes with the number of documents in each, largest first."""

    levels: list[tuple[int, DataFrame]] = field(default_factory=list)

    def add(self, docs: DataFrame, rows: int) -> None:
        """Index a batch of new documents. While the last level isn't twice the size of the next, the two merge."""
        self.levels.append((rows, index_level(docs)))
        while len(self.levels) > 1 and self.levels[-2][0] < 2 * self.levels[-1][0]:
            (a, last), (b, older) = self.levels.pop(), self.levels.pop()
            self.levels.append((a + b, older.union(last)))

    def scan(self) -> DataFrame:
        """Runs that are repeated as a whole (sure), and runs to be compared string by string: doc_id, start, stop, sure."""
        every = self.levels[0][1]
        for _, level in self.levels[1:]:
            every = every.union(level)
        order = ["anchor", "run", "doc_id", "start"]
        return every.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_scanned, "doc_id long, start int, stop int, sure boolean")


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each suffix with its neighbours. What lies beyond the partition may be equal in its anchor only."""
    held: pa.Table | None = None
    before: tuple[int, int] | None = None

    def judged(rows: pa.Table, after: tuple[int, int] | None) -> pa.RecordBatch:
        anchor, run = (rows.column(k).to_numpy() for k in ("anchor", "run"))
        near, same = np.ones(len(anchor) + 1, bool), np.zeros(len(anchor) + 1, bool)
        near[1:-1] = anchor[1:] == anchor[:-1]
        same[1:-1] = near[1:-1] & (run[1:] == run[:-1])
        for i, j, other in ((0, 0, before), (-1, -1, after)):
            if other:
                near[i] = anchor[j] == other[0]
                same[i] = near[i] and run[j] == other[1]
        sure = same[1:] | same[:-1]
        unequal = near & ~same
        asked = unequal[1:] | unequal[:-1]
        at = np.concatenate([np.flatnonzero(sure), np.flatnonzero(asked)])
        found = rows.select(["doc_id", "start", "stop"]).take(pa.array(at))
        flags = pa.array(np.arange(len(at)) < sure.sum())
        return pa.RecordBatch.from_arrays([*(c.combine_chunks() if c.num_chunks != 1 else c.chunk(0) for c in found.columns), flags],
                                          ["doc_id", "start", "stop", "sure"])

    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([batch])
            if held is not None:
                first = (rows.column("anchor")[0].as_py(), rows.column("run")[0].as_py())
                yield judged(held, first)
                before = (held.column("anchor")[-1].as_py(), held.column("run")[-1].as_py())
            held = rows
    if held is not None:
        yield judged(held, None)


def _single_strings(docs: DataFrame, asked: DataFrame) -> DataFrame:
    """Of the runs to be compared, the strings that occur twice or more: doc_id, start, stop."""
    asked = asked.select("doc_id", "start", "stop").distinct()
    wanted = IdFilter.of(asked, "doc_id")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column("runs")
            for part in text_slices(batch.column("text")):
                rolling = RollingHash(part.data)
                own = runs.slice(part.start, part.stop - part.start)
                flat, many = own.flatten(), np.diff(own.offsets.to_numpy())
                first, last = (flat.field(k).to_numpy() for k in (0, 1))
                text = np.repeat(np.arange(len(own)), many)
                count = last - first + 1
                start = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                text = np.repeat(text, count)
                at = part.offsets[text] + start
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rolling.of(at, at + LENGTH).view(np.int64)), pa.array(batch.column("doc_id").to_numpy()[part.start + text]), pa.array(start, pa.int32())],
                    ["string", "doc_id", "start"])

    runs = asked.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("runs"))
    strings = wanted.keep(docs, "doc_id").join(runs, "doc_id").select("doc_id", "text", "runs").mapInArrow(hashed, "string long, doc_id long, start int")
    twice = strings.groupBy("string").count().where("count > 1")
    return strings.join(twice, "string", "left_semi").select("doc_id", "start", F.col("start").alias("stop"))


def without_repeats(docs: DataFrame, index: RepeatIndex | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document without the bytes covered by a string of LENGTH bytes that also starts anywhere else.

    Strings are judged on the input, never cross from one document to the next, and may overlap their repeats. `index`
    must hold these documents; by default it is built from them. Returns doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs), kept_sha256 and kept (the remaining bytes). A NULL text is empty.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    if index is None:
        index = RepeatIndex()
        index.add(docs, 1)
    found = index.scan().checkpoint()
    covered = found.where("sure").select("doc_id", "start", "stop").union(_single_strings(docs, found.where("not sure")))
    covered = covered.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = [_cut(*x) for x in zip(part.column("text"), part.column("runs"))]
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string()), pa.array(columns[4], pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return docs.join(covered, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def _cut(text: pa.StringScalar, runs: pa.ListScalar) -> tuple[int, int, int, str, bytes]:
    data = text.as_buffer().to_pybytes()
    if not runs.is_valid:
        return len(data), 0, 0, hashlib.sha256(data).hexdigest(), data
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, runs.values.field(0).to_numpy(), 1)
    np.add.at(change, runs.values.field(1).to_numpy() + LENGTH, -1)
    gone = np.cumsum(change)[:-1] > 0
    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
    spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept
