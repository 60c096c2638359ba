"""Streaming landing, upsert and hourly health of the session feed."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmart.functions.columns import batch_date_of
from opsmart.operators.conform_endpoint import SESSION_COLUMNS, clean_app_sessions
from opsmart.operators.marts_endpoint import app_health_hourly
from opsmart.sources.feeds import add_audit_columns
from opsmart.sources.schemas import feed_schema
from opsmart.sources.tables import GOLD, SILVER, TableStore, new_run

SESSION_STATE = "conform_app_sessions"
HOURLY_TABLE = "app_health_hourly"
SEEN_TABLE = "app_health_hourly_seen"
STREAM_SESSIONS = "stream_sessions"
EVENT_DATE = "_event_date"


def session_file_stream(spark: SparkSession, feed_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Session feed files (parquet extracts with source_file) as a stream, oldest file first."""
    return (
        spark.readStream.schema(feed_schema("app_sessions"))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(feed_dir)
    )


def _run(query, once: bool):
    if once:
        query.awaitTermination()
    return query


def ingest_session_stream(
    spark: SparkSession, feed_dir: str, bronze_path: str, checkpoint: str, files_per_batch: int = 1, once: bool = True
):
    """Land feed files in bronze as they arrive (exactly once, split by _batch_date).

    With ``once`` the query processes what is available and stops; otherwise it keeps running.
    """
    stream = add_audit_columns(session_file_stream(spark, feed_dir, files_per_batch))
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("_batch_date")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return _run(writer.start(bronze_path), once)


def read_landed_sessions(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Bronze rows committed by the streaming sink (its log hides partial writes)."""
    schema = feed_schema("app_sessions").add("_ingested_at", "timestamp").add("_source_file", "string")
    df = spark.read.schema(schema.add("_batch_date", "string")).parquet(bronze_path)
    return df.withColumn("_batch_date", F.col("_batch_date").cast("string"))


def merge_session_batch(store: TableStore, batch: DataFrame, name: str = SESSION_STATE) -> None:
    """Merge one micro-batch of raw session rows into the keyed session table.

    Rows are cleaned and reduced per session_id (latest file date, then latest
    event time); a stored row from a later file than the micro-batch is kept.
    The table is stored by event date, so only the dates that gain or lose rows
    are rewritten. Merging the same batch twice leaves the table unchanged.
    """
    newest = [F.col("_batch"), F.col("event_timestamp")]
    rows = clean_app_sessions(batch, keep=(batch_date_of("source_file").alias("_batch"),))
    rows = rows.select(*SESSION_COLUMNS, "_batch", F.current_timestamp().alias("_processed_at"))
    store.upsert_partitioned(rows, SILVER, name, ["session_id"], F.to_date("event_timestamp"), EVENT_DATE, newest,
                             counted=False)


def session_upsert_stream(
    spark: SparkSession, feed_dir: str, store: TableStore, checkpoint: str, files_per_batch: int = 1, once: bool = True
):
    """Keep the keyed session table up to date as feed files arrive."""
    stream = session_file_stream(spark, feed_dir, files_per_batch)
    writer = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, _epoch: merge_session_batch(store, df))
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return _run(writer.start(), once)


def read_session_state(store: TableStore, name: str = SESSION_STATE) -> DataFrame | None:
    df = store.read(SILVER, name)
    return None if df is None else df.select(*SESSION_COLUMNS, "_processed_at")


def _write_hours(store: TableStore, run: str) -> None:
    """Aggregate the hours of all dates whose sessions this run, the last one, has written."""
    hourly = app_health_hourly(store.read(SILVER, STREAM_SESSIONS, run_id=run)).withColumn(EVENT_DATE, F.to_date("timestamp"))
    store.replace_partitions(hourly, GOLD, HOURLY_TABLE, EVENT_DATE, store.dates(SILVER, STREAM_SESSIONS, run), run, False)


def merge_hourly_batch(store: TableStore, batch: DataFrame, lateness: _dt.timedelta) -> None:
    """Fold one micro-batch into the deduplicated sessions and re-aggregate only the dates it touches.

    Rows whose event hour is more than ``lateness`` before the latest event time
    seen in earlier micro-batches are dropped. A session seen again keeps its
    latest event time. Sessions and hours are stored by event date, and only the
    dates of a session's old and new row are read in full and rewritten.

    The hours are aggregated from the dates that the batch wrote, under the same run
    id. So a batch that stopped between the two writes is noticed by the next one,
    which first writes the hours that are missing.
    """
    last = store.last_run(SILVER, STREAM_SESSIONS)
    if last and not store.written_by(GOLD, HOURLY_TABLE, last):
        _write_hours(store, last)
    seen = store.read(GOLD, SEEN_TABLE)
    rows = clean_app_sessions(batch)
    if seen is not None:
        horizon = seen.select(
            (F.col("max_event") - F.make_dt_interval(secs=F.lit(int(lateness.total_seconds())))).alias("_horizon")
        )
        rows = (
            rows.crossJoin(F.broadcast(horizon))
            .filter(F.col("event_timestamp").isNull() | (F.date_trunc("hour", "event_timestamp") >= F.col("_horizon")))
            .drop("_horizon")
        )
    sessions, dates = store.merged_partitions(
        rows, SILVER, STREAM_SESSIONS, ["session_id"], F.to_date("event_timestamp"), EVENT_DATE, [F.col("event_timestamp")])
    run = new_run()
    store.replace_partitions(sessions.hint("rebalance", EVENT_DATE), SILVER, STREAM_SESSIONS, EVENT_DATE, dates, run, False)
    _write_hours(store, run)

    latest_event = rows.agg(F.max("event_timestamp").alias("max_event"))
    if seen is not None:
        latest_event = latest_event.unionByName(seen).agg(F.max("max_event").alias("max_event"))
    store.write(latest_event, GOLD, SEEN_TABLE)


def app_health_hourly_stream(
    spark: SparkSession,
    feed_dir: str,
    store: TableStore,
    checkpoint: str,
    lateness: _dt.timedelta = _dt.timedelta(days=5),
    files_per_batch: int = 1,
    once: bool = True,
):
    """Maintain the hourly application health table incrementally from the session stream."""
    stream = session_file_stream(spark, feed_dir, files_per_batch)
    writer = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, _epoch: merge_hourly_batch(store, df, lateness))
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return _run(writer.start(), once)
