"""SentencePiece encoding and decoding of whole tables by suffix-array matching.

A vocabulary's pieces never reach over the start of a word, so words are encoded once for all places where they occur.
The new words of a batch are joined into one text and indexed by a suffix array. A binary search finds every piece's
range of occurrences in it. Sorted by position, these edges are the steps that each word may take; relaxing them joins
neighbouring symbols, best piece first, until no edge spans two of them, as byte-pair encoding asks for.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmart.llm.textarrays import text_slices
from opsmart.llm.workermemory import kept_in_worker

SPACE = "▁"
WORD = re.compile(rf"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+")
SEPARATOR = 0x110000  # after the last code point
KNOWN_WORDS = 400_000
LONGEST_KEPT_WORD = 64
BYTES_PER_CALL = 2 << 20
TEXTS_PER_CALL = 256
NONE = np.iinfo(np.int32).max


class Pieces:
    """A byte-pair vocabulary as arrays: the pieces that text can match, their code points and ids."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        byte = {i: int(model.id_to_piece(i)[3:5], 16) for i in ids if model.is_byte(i)}
        self.bytes = np.zeros(256, np.int64)
        self.bytes[list(byte.values())] = list(byte)
        self.decoded = [bytes([byte[i]]) if i in byte else b"" if model.is_control(i) else model.id_to_piece(i).encode() for i in ids]
        normal = [i for i in ids if not (i in byte or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        names = [model.id_to_piece(i) for i in normal]
        order = sorted(range(len(normal)), key=lambda j: -model.get_score(normal[j]))
        self.ids = np.array([normal[j] for j in order])  # best first
        self.sizes = np.array([len(names[j]) for j in order])
        self.longest = int(self.sizes.max())
        self.codes = np.zeros((len(order), self.longest), np.int32)
        for row, j in enumerate(order):
            self.codes[row, : len(names[j])] = list(map(ord, names[j]))


class TextIndex:
    """A text's suffixes in the order of their first `depth` symbols at least.

    As many leading symbols of each suffix as fit are packed into one number, `heads`; doubling orders by the others.
    """

    def __init__(self, codes: np.ndarray, depth: int):
        present = np.zeros(SEPARATOR + 1, bool)
        present[codes] = True
        self.symbols = np.cumsum(present, dtype=np.int32) * present  # 0: not in the text
        self.bits = int(self.symbols.max()).bit_length()
        self.width = min(62 // self.bits, depth)
        n = len(codes)
        padded = np.concatenate([self.symbols[codes], np.zeros(self.width, np.int32)])
        key = self.packed(padded[i : i + n] for i in range(self.width))
        self.order, done = np.argsort(key), self.width
        self.heads = key[self.order]
        while done < depth:
            rank = np.empty(n, np.int64)
            rank[self.order] = np.cumsum(np.diff(key[self.order], prepend=-1) != 0)
            key = rank * (n + 1)
            key[: max(n - done, 0)] += rank[done:]
            self.order = np.argsort(key)
            done *= 2

    def packed(self, columns: Iterable[np.ndarray]) -> np.ndarray:
        key = np.int64(0)
        for column in columns:
            key = key << self.bits | column
        return key


def occurrences(pieces: Pieces, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places where a piece occurs in the text: keys (start and length) in order, with the pieces' ranks."""
    index = TextIndex(codes, pieces.longest)
    padded = np.concatenate([codes, np.full(pieces.longest, -1, np.int32)])
    column = np.arange(pieces.longest)
    own = column < pieces.sizes[:, None]
    symbols = np.where(own, index.symbols[pieces.codes], 0)
    head = index.packed(symbols[:, i].astype(np.int64) for i in range(index.width))
    free = index.bits * np.maximum(index.width - pieces.sizes, 0)
    first, last = np.searchsorted(index.heads, head), np.searchsorted(index.heads, head + (1 << free) - 1, "right")
    last = np.where((own & (symbols == 0)).any(axis=1), first, last)

    def bound(after: bool) -> np.ndarray:
        """Where the range of each piece that is longer than a head starts or ends."""
        low, high = first.copy(), last.copy()
        while (open_ := np.flatnonzero((low < high) & (pieces.sizes > index.width))).size:
            middle = (low[open_] + high[open_]) // 2
            text, wanted = padded[index.order[middle][:, None] + column], pieces.codes[open_]
            unequal = (text != wanted) & own[open_]
            at = unequal.argmax(axis=1)
            row = np.arange(len(open_))
            below = np.where(unequal[row, at], text[row, at] < wanted[row, at], after)
            low[open_] = np.where(below, middle + 1, low[open_])
            high[open_] = np.where(below, high[open_], middle)
        return low

    long = pieces.sizes > index.width
    first, last = np.where(long, bound(False), first), np.where(long, bound(True), last)
    count = last - first
    rank = np.repeat(np.arange(len(count), dtype=np.int32), count)
    start = index.order[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]
    key = start * (pieces.longest + 1) + pieces.sizes[rank]
    by_place = np.argsort(key)
    return key[by_place], rank[by_place]


def encode_words(pieces: Pieces, words: list[str]) -> Iterator[bytes]:
    """The ids of each word, as 32-bit integers in a row."""
    codes = np.frombuffer(("\0".join(words) + "\0").encode("utf-32-le"), np.int32).copy()
    ends = np.cumsum([len(w) + 1 for w in words])
    codes[ends - 1] = SEPARATOR
    keys, ranks = occurrences(pieces, codes)
    word = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))

    def piece(start: np.ndarray, size: np.ndarray) -> np.ndarray:
        key = start * (pieces.longest + 1) + size
        at = np.minimum(np.searchsorted(keys, key), max(len(keys) - 1, 0))
        return np.where((keys[at] == key) & (size <= pieces.longest), ranks[at], NONE) if len(keys) else np.full(len(key), NONE, np.int32)

    starts = np.delete(np.arange(len(codes)), ends - 1)
    sizes, owner = np.ones(len(starts), np.int64), np.delete(word, ends - 1)
    finished: list[tuple[np.ndarray, np.ndarray]] = []
    while len(starts):
        joined = np.full(len(starts), NONE, np.int32)
        pair = np.flatnonzero(owner[1:] == owner[:-1])
        joined[pair] = piece(starts[pair], sizes[pair] + sizes[pair + 1])
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        best = np.repeat(np.minimum.reduceat(joined, first), np.diff(first, append=len(owner)))
        done = best == NONE
        finished.append((starts[done], sizes[done]))
        take = (joined == best) & ~done
        run = np.arange(len(take)) - np.maximum.accumulate(np.where(take, -1, np.arange(len(take))))
        take &= run % 2 == 1  # of overlapping pairs, every other one from the left
        sizes[np.flatnonzero(take)] += sizes[np.flatnonzero(take) + 1]
        stay = ~done
        stay[np.flatnonzero(take) + 1] = False
        starts, sizes, owner = starts[stay], sizes[stay], owner[stay]
    start, size = (np.concatenate([x[i] for x in finished]) if finished else np.empty(0, np.int64) for i in (0, 1))
    order = np.argsort(start)
    start, size = start[order], size[order]
    rank = piece(start, size)
    ids = np.where(rank == NONE, -1, pieces.ids[np.minimum(rank, len(pieces.ids) - 1)]).astype(np.int32)
    cuts, unknown = np.searchsorted(start, ends), np.flatnonzero(ids < 0)
    data, begin = ids.tobytes(), 0
    spelled = set(np.searchsorted(cuts, unknown, "right").tolist())
    for i, end in enumerate(cuts.tolist()):
        yield _with_bytes(pieces, ids[begin:end], codes[start[begin:end]]) if i in spelled else data[4 * begin : 4 * end]
        begin = end


def _with_bytes(pieces: Pieces, ids: np.ndarray, codes: np.ndarray) -> bytes:
    """A word's ids, where characters outside the vocabulary become the ids of their UTF-8 bytes."""
    return np.concatenate([[i] if i >= 0 else pieces.bytes[list(chr(c).encode())] for i, c in zip(ids, codes)]).astype(np.int32).tobytes()


class Encoder(dict):
    """The ids of known words as bytes; a worker process keeps them between batches."""

    def __init__(self, path: str):
        super().__init__()
        self.pieces = Pieces(path)

    def of(self, texts: list[str]) -> Iterator[bytes]:
        split = [WORD.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if len(self) > KNOWN_WORDS:
            self.clear()
        new = list({w for words in split for w in words if w not in self})
        if new:
            self.update(zip(new, encode_words(self.pieces, new)))
        for words in split:
            yield b"".join(map(self.__getitem__, words))
        for w in new:
            if len(w) > LONGEST_KEPT_WORD:
                del self[w]


@kept_in_worker
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def _model_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _ids(encoder: Encoder, texts: pa.Array) -> pa.ListArray:
    data = list(encoder.of(texts.to_pylist()))
    ends = np.cumsum([0, *(len(d) // 4 for d in data)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(data), np.int32)), mask=texts.is_null())


def _decoded(pieces: Pieces, ids: pa.ListArray) -> pa.Array:
    def text(own: pa.ListScalar) -> str | None:
        if not own.is_valid:
            return None
        found = b"".join(map(pieces.decoded.__getitem__, own.values.to_numpy().tolist()))
        return found.decode("utf-8", "replace").replace(SPACE, " ").removeprefix(" ")

    return pa.array(map(text, ids), pa.string())


def encode(docs: DataFrame, model: str | None = None, with_text: bool = False, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and ids of every whole text. A NULL text has NULL ids, an empty one none; repeated rows are all returned.

    model: path of a SentencePiece byte-pair model without normalization; by default piece_bpe_32k.model in the folder
    that TOKENIZER_DIR names. with_text: also return `text`, decoded from the ids in the same pass.
    It equals the original but for the mark U+2581, which stands for a space. An empty table gives an empty result.
    """
    path = _model_path(model)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        for batch in batches:
            for part in text_slices(batch.column(1), BYTES_PER_CALL):
                own = batch.slice(part.start, part.stop - part.start)
                ids = _ids(encoder, own.column(1))
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), ids, *([_decoded(encoder.pieces, ids)] if with_text else [])], ["doc_id", "ids", *["text"] * with_text])

    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return own.mapInArrow(encoded, f"doc_id {dict(own.dtypes)['doc_id']}, ids array<int>" + ", text string" * with_text)


def decode(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id, ids and the text that the ids stand for. Bytes that are no UTF-8 become replacement characters."""
    path = _model_path(model)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _encoder(path).pieces
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_PER_CALL):
                part = batch.slice(at, TEXTS_PER_CALL)
                yield pa.RecordBatch.from_arrays([*part.columns, _decoded(pieces, part.column("ids"))], [*part.schema.names, "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, f"doc_id {dict(encoded.dtypes)['doc_id']}, ids array<int>, text string")
