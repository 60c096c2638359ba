"""Packing tokenized documents into sequences of a fixed capacity.

How well pieces fit together depends only on their lengths, and there are no more lengths than the capacity. So the
plan is made from the histogram of lengths, whatever the number of documents: first a dominance reduction fixes sets
that no other choice can beat (a piece that fills a sequence, one that nothing fits beside, a pair that fills it
exactly or that only one more piece can join), then best fit decreasing places the rest. Both handle all pieces of one
length at a time. Each piece then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsmart.llm.workermemory import kept_in_worker

CAPACITY = 4096
END_ID = 1
CACHE_WORDS = 500_000
LONGEST_KEPT_WORD = 64
WORDS_PER_CALL = 200
TEXTS_PER_CALL = 256
RANK_GROUP_ROWS = 20_000
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordIds(dict):
    """The ids of a word as little-endian bytes, as the tokenizer gives them.

    The vocabulary's words end at white space, which it drops, so a text's ids are those of its words in a row. A
    worker process keeps the words that it has met lately, also from one task to the next.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._older: dict[str, bytes] = {}
        self._tokenizer = Tokenizer.from_file(path)

    def __missing__(self, word: str) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            ids = np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(word) <= LONGEST_KEPT_WORD:
            self._keep([(word, ids)])
        return ids

    def _keep(self, known: Iterable[tuple[str, bytes]]) -> None:
        if len(self) >= CACHE_WORDS:
            self._older = dict(self)
            self.clear()
        self.update(known)

    def _learn(self, words: list[str]) -> None:
        """Tokenize many new words in one call each; a token belongs to the word in which it starts."""
        for at in range(0, len(words), WORDS_PER_CALL):
            part = words[at : at + WORDS_PER_CALL]
            found = self._tokenizer.encode(" ".join(part), add_special_tokens=False)
            starts = np.fromiter(chain.from_iterable(found.offsets), np.int64)[::2]
            cuts = (np.searchsorted(starts, np.cumsum([len(w) + 1 for w in part])) * 4).tolist()
            ids = np.array(found.ids, "<u4").tobytes()
            self._keep(zip(part, map(ids.__getitem__, map(slice, [0, *cuts], cuts))))

    def of(self, texts: list[str]) -> Iterator[bytes]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        new = filterfalse(self._older.__contains__, filterfalse(self.__contains__, set(chain.from_iterable(split))))
        self._learn([w for w in new if len(w) <= LONGEST_KEPT_WORD])
        for words in split:
            yield b"".join(map(self.__getitem__, words))


@kept_in_worker
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ids and an end id, cut into pieces of at most `capacity` only where they are more.

    Returns doc_id, piece, start, length, ids_crc32 and, if asked for, ids. A NULL or empty text has the end id alone.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer)
        parts = (batch.slice(at, TEXTS_PER_CALL) for batch in batches for at in range(0, batch.num_rows, TEXTS_PER_CALL))
        for batch in parts:
            rows: list[tuple] = []
            ids: list[np.ndarray] = []
            for key, data in zip(batch.column(0).to_pylist(), words.of([x or "" for x in batch.column(1).to_pylist()])):
                data += end
                for piece, at in enumerate(range(0, len(data), 4 * capacity)):
                    part = data[at : at + 4 * capacity]
                    rows.append((key, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                    if with_ids:
                        ids.append(np.frombuffer(part, "<u4").astype(np.int32))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if columns:
                yield pa.RecordBatch.from_arrays(columns + [pa.array(ids, pa.list_(pa.int32()))] * with_ids, names + ["ids"] * with_ids)

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        cut, PIECE_SCHEMA + ", ids array<int>" * with_ids)


class _Plan:
    """Runs of pieces of one length and the sequences that take them."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = {n: c for n, c in counts.items() if c}
        self.lengths = sorted(self.left)
        self.used = dict.fromkeys(counts, 0)
        self.capacity, self.sequences = capacity, 0
        self.runs: list[tuple[int, int, int, int, int]] = []  # length, first rank, sequence, offset, pieces in each sequence

    def _take(self, length: int, sequences: int, first: int, offset: int, each: int = 1) -> None:
        self.runs.append((length, self.used[length], first, offset, each))
        self.used[length] += sequences * each
        self.left[length] -= sequences * each
        if not self.left[length]:
            del self.left[length]
            self.lengths.pop(bisect_left(self.lengths, length))

    def _smallest(self, longest: int, room: int) -> int:
        """How many of the shortest pieces fit beside one of the longest, counted up to 3."""
        fit = 0
        for n in self.lengths[:3]:
            for _ in range(min(3 - fit, self.left[n] - (n == longest))):
                if n > room:
                    return fit
                room, fit = room - n, fit + 1
        return fit

    def reduce(self) -> None:
        """Fix the sets that dominate all others holding their longest piece.

        With the longest piece go: nothing if nothing fits; else the longest piece that fits, if the two fill the
        sequence, if no second piece could join, or if no two others that fit together are longer than it.
        """
        for longest in reversed(list(self.lengths)):
            while self.left.get(longest, 0):
                room, fit = self.capacity - longest, self._smallest(longest, self.capacity - longest)
                if not fit:
                    self._take(longest, count := self.left[longest], self.sequences, 0)
                    self.sequences += count
                    continue
                at = bisect_left(self.lengths, room + 1) - 1
                if self.lengths[at] == longest and self.left[longest] == 1:
                    at -= 1
                partner = self.lengths[at]
                if partner < room and fit > 1 and not (fit == 2 and self._best_pair(longest, room) <= partner):
                    break
                if partner == longest:
                    self._take(longest, count := self.left[longest] // 2, self.sequences, 0, 2)
                else:
                    count = 1 if partner < room and fit == 2 else min(self.left[longest], self.left[partner])
                    self._take(longest, count, self.sequences, 0)
                    self._take(partner, count, self.sequences, longest)
                self.sequences += count

    def _best_pair(self, longest: int, room: int) -> int:
        """The greatest total of two pieces that fit together beside one of the longest."""
        best, low, high = 0, 0, bisect_left(self.lengths, room + 1) - 1
        while low <= high:
            a, b = self.lengths[low], self.lengths[high]
            if a + b > room or low == high and self.left[a] - (a == longest) < 2:
                high -= 1
            else:
                best, low = max(best, a + b), low + 1
        return best

    def fill(self) -> None:
        """Best fit decreasing over groups of sequences with equal room, all pieces of one length at a time."""
        groups: list[tuple[int, int, int]] = []  # room, first sequence, sequences
        for length in reversed(list(self.lengths)):
            while length in self.left:
                at = bisect_left(groups, (length,))
                if at == len(groups):
                    each = self.capacity // length
                    full, rest = divmod(self.left[length], each)
                    room, first, count, each = (self.capacity, self.sequences, full, each) if full else (self.capacity, self.sequences, 1, rest)
                    self.sequences += count
                else:
                    room, first, count = groups.pop(at)
                    each = min(room // length, self.left[length])
                    taken = min(count, self.left[length] // each)
                    if taken < count:
                        insort(groups, (room, first + taken, count - taken))
                    count = taken
                self._take(length, count, first, self.capacity - room, each)
                if room - each * length:
                    insort(groups, (room - each * length, first, count))


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Runs (length, first rank, first sequence, offset, pieces in each sequence) that place counts[n] pieces of length n.

    Sorted by length and first rank. Their number depends on the capacity, not on the number of pieces.
    """
    plan = _Plan(counts, capacity)
    plan.reduce()
    plan.fill()
    return np.array(sorted(plan.runs), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each piece (doc_id, piece, length, ...) a sequence_id and its offset there.

    Pieces of one length are ranked in salted groups, so a length that very many pieces share is spread over tasks.
    """
    sizes = pieces.groupBy("length").count().toPandas()
    groups = int(sizes["count"].sum()) // RANK_GROUP_ROWS + 1
    plan = packing_plan(dict(zip(sizes["length"].tolist(), sizes["count"].tolist())), capacity)
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int"))
    before = salted.groupBy("length", "salt").count().select(
        "length", "salt", (F.sum("count").over(Window.partitionBy("length").orderBy("salt")) - F.col("count")).alias("before"))
    order = Window.partitionBy("length", "salt").orderBy("doc_id", "piece")
    ranked = salted.withColumn("rank", F.row_number().over(order)).join(before, ["length", "salt"]).select(
        *pieces.columns, (F.col("before") + F.col("rank") - 1).alias("rank"))
    keys = (plan[:, 0] << 44) + plan[:, 1]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(k).to_numpy() for k in ("length", "rank"))
            run = plan[np.searchsorted(keys, (length << 44) + rank, "right") - 1]
            sequence, place = np.divmod(rank - run[:, 1], np.maximum(run[:, 4], 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(run[:, 2] + sequence), pa.array(run[:, 3] + place * length)],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    return ranked.mapInArrow(placed, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, with_ids: bool = False,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize all documents and pack them into as few sequences as the plan can.

    tokenizer: path of a tokenizers file; by default word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    Returns a row for each piece: doc_id, piece, start, length, ids_crc32, ids if asked for, sequence_id and offset.
    Rows repeated in full are packed as often as they occur. An empty table gives an empty result.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(token_pieces(docs, path, capacity, with_ids, doc_id, text).checkpoint(), capacity)
