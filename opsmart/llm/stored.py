"""Intermediate tables in the shared folder: they cut lineage, survive lost executors and stay compressed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from opsmart.session import scratch_root

DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


# Parquet looks at its buffers after every hundredth row only, unless told otherwise.
LARGE_RECORDS = {"parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1, "parquet.block.size.row.check.min": 1,
                 "parquet.block.size.row.check.max": 1, "parquet.block.size": 16 << 20, "parquet.enable.dictionary": "false"}


def stored(rows: DataFrame, large_records: bool = False) -> DataFrame:
    """The same rows, written as Parquet and read again.

    A table holds columns of ids and numbers in a fraction of the bytes that a checkpoint needs for them, and small files
    are read several to a task. Once it is written, nothing needs the shuffle files behind it, so Spark drops them.
    With `large_records`, of a megabyte each or so, writers and readers hold a few of them at a time.
    """
    spark = rows.sparkSession
    path = scratch_root(spark, "step")
    before = spark.conf.get(DROP_SHUFFLE_FILES, "false")
    spark.conf.set(DROP_SHUFFLE_FILES, "true")
    try:
        rows.write.options(compression="zstd", **(LARGE_RECORDS if large_records else {})).parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLE_FILES, before)
    return spark.read.schema(rows.schema).parquet(path)
