"""Days brought in one by one, again and corrected, end in the same tables as one run over all final files."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from opsmart.functions.columns import batch_date_of
from opsmart.plans import queries as Q
from opsmart.plans import refresh as RF
from opsmart.sources.tables import BRONZE, GOLD, SILVER, TableStore
from tests.conftest import assert_same_rows, data_dir

# Keyed tables and tables by date, hourly marts, and a table that two marts need.
FEEDS = ("app_sessions", "segment_samples", "tickets", "infra_alerts", "flows")


def _root(spark):
    return f"{spark.conf.get('spark.checkpoint.dir')}/daily-{uuid.uuid4().hex[:8]}"


def _other_files(store, name, date):
    return {f for f in store.read(BRONZE, name).inputFiles() if f"_batch_date={date}" not in f}


def test_days_again_and_corrected_equal_one_run(spark):
    """A record of every feed's 20 March file is dropped and others change, after the last day has been stored."""
    root, day = _root(spark), "20260320"
    original, corrected = {}, {}
    for feed in FEEDS:
        rows = Q.feed(spark, data_dir("sf0.001"), feed)
        rows.write.partitionBy("source_file").parquet(f"{root}/original/{feed}.parquet")
        of_day = batch_date_of("source_file") == day
        # Made-up corrections: a third of the day's records go, and the rest of the sessions were worse.
        kept = rows.where(~of_day | (F.pmod(F.xxhash64(rows.columns[0], rows.columns[-2]), F.lit(3)) > 0))
        if feed == "app_sessions":
            kept = kept.withColumn("experience_score", F.when(of_day, F.col("experience_score") / 2).otherwise(F.col("experience_score")))
        kept.write.partitionBy("source_file").parquet(f"{root}/corrected/{feed}.parquet")
        original[feed], corrected[feed] = ((f"{root}/{kind}/{feed}.parquet", "parquet") for kind in ("original", "corrected"))

    store = TableStore(spark, f"{root}/a")
    before = RF.daily_refresh(spark, store, original, "20260331", backfill=True)
    files = _other_files(store, "ingest_app_sessions", "20260331")
    first = RF.daily_refresh(spark, store, original, "20260331")
    assert RF.daily_refresh(spark, store, original, "20260331") == first  # once more changes nothing
    assert _other_files(store, "ingest_app_sessions", "20260331") == files
    summary = {r.feed: r for r in RF.daily_summary(spark, before, first).collect()}
    for feed in ("app_sessions", "tickets", "flows"):
        dates = Q.feed(spark, data_dir("sf0.001"), feed).groupBy(batch_date_of("source_file").alias("d")).count().collect()
        assert summary[feed].bronze_before == sum(r["count"] for r in dates if r.d < "20260331")
        assert summary[feed].bronze_added == sum(r["count"] for r in dates if r.d == "20260331")
    RF.daily_refresh(spark, store, corrected, day)

    clean = TableStore(spark, f"{root}/b")
    tables = [table[:2] for table in RF.daily_refresh(spark, clean, corrected, "20260401", backfill=True)]
    for layer, name in tables:
        found, expected = (s.read(layer, name).drop("_processed_at", "_ingested_at") for s in (store, clean))
        assert found.columns == expected.columns
        assert_same_rows(found.collect(), expected.collect())
    assert {layer for layer, _ in tables} == {BRONZE, SILVER, GOLD}


def test_files_of_other_days_are_not_opened(spark):
    root = _root(spark)
    rows = Q.feed(spark, data_dir("sf0.001"), "throughput_samples")
    rows.write.partitionBy("source_file").parquet(f"{root}/feed")
    broken = spark.createDataFrame([("no Parquet",)], "value string").coalesce(1)  # a file that can't be read, made for the test
    broken.write.text(f"{root}/broken")
    path, files = TableStore(spark, root)._hadoop(f"{root}/broken/part-*")
    target, _ = TableStore(spark, root)._hadoop(f"{root}/feed/source_file=throughput_samples_20260310.jsonl/part-x.parquet")
    files.rename(files.globStatus(path)[0].getPath(), target)
    steps = [s for s in RF._network_steps() if s.name == "ingest_throughput_samples"]
    feeds = {"throughput_samples": (f"{root}/feed", "parquet")}
    landed = RF.run_steps(spark, TableStore(spark, f"{root}/t"), steps, feeds, dates=lambda date: date == "20260331")
    assert landed[0][2] == rows.where(batch_date_of("source_file") == "20260331").count() > 0
