"""How the corpus filters interact: what each removes at every place in every order, and its fair share of the removals.

Each document is judged once by all filters; its failures form a number of five bits. Counts of these numbers per part of
the corpus (at most 32 a part) hold all that the audit needs. The documents that a coalition of filters removes are a
cooperative game; its potential (Hart and Mas-Colell) follows from the potentials of the coalitions with one filter less,
and a filter's Shapley value is the potential of all filters minus the potential of all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsmart.llm.stored import stored

FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
RESULT = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)
COALITIONS = 1 << len(FILTERS)
ORDERS = list(permutations(range(len(FILTERS))))
PARTS_AT_ONCE = 64


def text_failures(text: Column) -> Column:
    """Which filters a text fails by itself, as bits: A too short, B repetitive, C in capitals, D with symbols."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    tests = (
        F.size(words) < MIN_WORDS,
        100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITALS_PERCENT * F.char_length(text),
        text.rlike(r"[#$%&*|]"),
    )
    return sum((test.cast("int") * (1 << i) for i, test in enumerate(tests[1:], 1)), tests[0].cast("int"))


def failure_counts(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """part, fails (bits of FILTERS) and the numbers of documents, good ones and toxic ones with exactly these failures.

    Filter E removes copies: all documents with a text but the one with the smallest id. So the documents that pass it
    are counted once for each text, and those that fail it are all others. No group of copies is gathered anywhere.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    judged = stored(docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        text_failures(whole).alias("fails"), F.unhex(F.sha2(whole, 256)).alias("digest")))
    known = labels.groupBy("doc_id").agg(*(F.coalesce(F.max((F.col(name) == 1).cast("int")), F.lit(0)).alias(flag)
                                           for name, flag in (("quality", "good"), ("toxic", "toxic"))))
    cell = ["part", "fails", "good", "toxic"]
    rated = judged.join(known, "doc_id", "left").fillna(0, ["good", "toxic"])
    every = rated.groupBy(*cell).agg(F.count(F.lit(1)).alias("n"))
    first = rated.groupBy("digest").agg(F.min(F.struct("doc_id", *cell)).alias("first")).select("first.*").groupBy(*cell).agg(
        F.count(F.lit(1)).alias("n"))
    copies = F.col("fails") + (1 << FILTERS.index("E"))
    moved = every.withColumn("fails", copies).unionByName(first).unionByName(
        first.withColumn("fails", copies).withColumn("n", -F.col("n")))
    return moved.groupBy("part", "fails").agg(
        F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def potentials(removed: np.ndarray) -> np.ndarray:
    """The potential of every coalition (last axis) of a game, times the number of orders, which keeps it whole."""
    out = np.zeros_like(removed)
    for members in range(1, COALITIONS):
        filters = [i for i in range(len(FILTERS)) if members >> i & 1]
        smaller = sum(out[..., members ^ (1 << i)] for i in filters)
        out[..., members] = (factorial(len(FILTERS)) * removed[..., members] + smaller) // len(filters)
    return out


def audit(cells: np.ndarray) -> dict[str, np.ndarray]:
    """The results for parts with counts cells[part, fails, (documents, good, toxic)], each as [part, order, step]."""
    masks = np.arange(COALITIONS)
    removed = np.einsum("pfk,fs->pks", cells, (masks[:, None] & masks[None, :] != 0).astype(np.int64))
    order = np.array(ORDERS)
    after = np.cumsum(1 << order, axis=1)
    before = after - (1 << order)
    documents, good, toxic = (removed[:, k] for k in range(3))
    alone = COALITIONS - 1 - (1 << np.arange(len(FILTERS)))
    potential = potentials(documents)
    lost = documents[:, after] - documents[:, before]
    return {
        "kept": cells[:, :, 0].sum(axis=1)[:, None, None] - documents[:, after],
        "removed": lost,
        "redundant": documents[:, 1 << order] - lost,
        "unique_fails": (documents[:, -1:] - documents[:, alone])[:, order],
        "good_lost": good[:, after] - good[:, before],
        "toxic_lost": toxic[:, after] - toxic[:, before],
        "shapley": (potential[:, -1:] - potential[:, alone])[:, order],
    }


def audit_filters(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """One row for each part of the corpus, order of the filters and step of that order.

    kept, removed, redundant (failing, but removed before), unique_fails, good_lost and toxic_lost count documents of the
    part; shapley sums what the step's filter removes over all orders. labels holds doc_id, quality and toxic; only ones
    count. A NULL text is empty and a NULL part is the empty one. Of equal texts, the smallest id is the original; ids are
    unique, and of a repeated row the second one is a copy. An empty table gives no rows. Other columns are ignored.
    """
    cells = failure_counts(docs, labels, doc_id, text, part).groupBy("part").agg(
        F.collect_list(F.struct("fails", "documents", "good", "toxic")).alias("cells"))

    def audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["".join(FILTERS[i] for i in order) for order in ORDERS]
        steps = len(ORDERS) * len(FILTERS)
        for batch in batches:
            for start in range(0, len(batch), PARTS_AT_ONCE):
                some = batch.slice(start, PARTS_AT_ONCE)
                held = some.column("cells")
                owner = np.repeat(np.arange(len(some)), held.value_lengths().to_numpy())
                flat = held.flatten()
                cells = np.zeros((len(some), COALITIONS, 3), np.int64)
                for k, name in enumerate(("documents", "good", "toxic")):
                    cells[owner, flat.field("fails").to_numpy(), k] = flat.field(name).to_numpy()
                found = audit(cells)
                yield pa.RecordBatch.from_arrays([
                    some.column("part").take(pa.array(np.repeat(np.arange(len(some)), steps))),
                    pa.array(np.tile(np.repeat(names, len(FILTERS)), len(some))),
                    pa.array(np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(some) * len(ORDERS))),
                    *(pa.array(found[name].ravel()) for name in COUNTS)], ["part", "filter_order", "step", *COUNTS])

    return cells.mapInArrow(audited, RESULT)
