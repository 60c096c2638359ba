"""A filter of fixed size over integer ids, to keep texts that a join can't need out of its shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 23


class IdFilter:
    """One bit for each remainder of an id; it passes every id that it was made from, and some others."""

    def __init__(self, words):
        self._words = words

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> IdFilter:
        """At most BITS / 32 words reach the driver, whatever the number of ids."""
        slot = F.pmod(F.col(column), F.lit(BITS))
        found = rows.select(F.floor(slot / 32).cast("int").alias("word"), (slot % 32).cast("int").alias("bit")).groupBy(
            "word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toPandas()
        words = np.zeros(BITS // 32, np.int64)
        words[found["word"]] = found["bits"]
        return cls(rows.sparkSession.sparkContext.broadcast(words))

    def mask(self, ids: np.ndarray) -> np.ndarray:
        at = ids % BITS
        return (self._words.value[at // 32] >> (at % 32)) & 1 == 1

    def keep(self, docs: DataFrame, column: str) -> DataFrame:
        """The rows whose id the filter passes."""
        def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(self.mask(batch.column(column).to_numpy())))

        return docs.mapInArrow(kept, docs.schema)
