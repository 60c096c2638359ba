"""Streaming alarm state: the current row of every alert key, kept up to date from the alarm feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmart.operators.conform_network import ALARM_COLUMNS, flatten_alarms
from opsmart.sources.schemas import feed_schema
from opsmart.sources.tables import SILVER, TableStore

ALARM_STATE = "conform_alarms"
ALARM_ORDER = ("event_timestamp", "last_occurrence")


def alarm_file_stream(spark: SparkSession, feed_dir: str, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(feed_schema("alarms"))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(feed_dir)
    )


def merge_alarm_batch(store: TableStore, batch: DataFrame, name: str = ALARM_STATE) -> None:
    """Merge a micro-batch: per alert key the row with the latest event time (then last occurrence) wins,
    whether it is stored or new, so a late update never replaces a newer state.

    The state is stored by event date, so only the dates that gain or lose rows are rewritten.
    """
    rows = flatten_alarms(batch).select(*ALARM_COLUMNS, F.current_timestamp().alias("_processed_at"))
    order = [F.col(c) for c in ALARM_ORDER]
    store.upsert_partitioned(rows, SILVER, name, ["alert_key"], F.to_date("event_timestamp"), "_event_date", order,
                             counted=False)


def alarm_state_stream(
    spark: SparkSession, feed_dir: str, store: TableStore, checkpoint: str, files_per_batch: int = 1, once: bool = True
):
    """Keep the silver alarm table current as alarm feed files arrive."""
    stream = alarm_file_stream(spark, feed_dir, files_per_batch)
    writer = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, _epoch: merge_alarm_batch(store, df))
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def read_alarm_state(store: TableStore, name: str = ALARM_STATE) -> DataFrame | None:
    return store.read(SILVER, name)
