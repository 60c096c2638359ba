"""Keyed deduplication and upsert as set operations.

``latest_per_key`` keeps one row per key with a single aggregation: the
winning row is the maximum of a struct (ordering fields first, then the whole
row), which Spark combines map-side before the shuffle, so a key holding a
large share of the rows is reduced to one row per map task instead of being
sorted in one task. NULL ordering values rank earliest; full ties resolve to
the same row on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (NULL earliest)."""
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    best = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        F.struct(*[F.col(f"`{c}`") for c in payload]).alias("_row"),
    )
    reduced = df.groupBy(*keys).agg(F.max(best).alias("_best"))
    return reduced.select(*keys, *[F.col(f"_best._row.`{c}`").alias(c) for c in payload]).select(
        *[F.col(f"`{c}`") for c in df.columns]
    )


def reject_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond) if cond is not None else df


def upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Matched keys take the source row, new keys are inserted, other target rows stay.

    With no target yet the result is the source. Rows with a NULL key never enter.
    """
    source = reject_null_keys(source, keys)
    if target is None:
        return source
    kept = target.join(source.select(*keys), list(keys), "left_anti").select(*[F.col(f"`{c}`") for c in target.columns])
    return kept.unionByName(source, allowMissingColumns=True)


def dedup_upsert(
    target: DataFrame | None, source: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """``upsert`` after reducing the source to its latest row per key."""
    return upsert(target, latest_per_key(reject_null_keys(source, keys), keys, order), keys)


def apply_batches_in_order(
    df: DataFrame, keys: Sequence[str], batch_col: str, order: Sequence[Column]
) -> DataFrame:
    """Result of merging every batch into an empty state in batch order.

    Each batch is deduplicated on the key by ``order`` and a later batch
    overwrites an earlier one, so the survivor of a key is its row in the
    latest batch containing it; this is one aggregation instead of one merge
    per batch.
    """
    return latest_per_key(reject_null_keys(df, keys), keys, [F.col(batch_col), *order])
