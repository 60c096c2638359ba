"""Bronze batch replacement, schema widening, versioned writes and resumable refresh."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from opsmart.plans import queries as Q
from opsmart.plans import refresh as RF
from opsmart.sources.feeds import ingest
from opsmart.sources.tables import SILVER, TableStore


def _store(spark):
    return TableStore(spark, f"{spark.conf.get('spark.checkpoint.dir')}/t-{uuid.uuid4().hex[:8]}")


def test_replayed_batch_replaces_only_itself(spark, sf001):
    store = _store(spark)
    batches = ingest(Q.feed(spark, sf001, "app_sessions"))
    store.write_bronze(batches, "b")
    before = {r[0]: r[1] for r in store.read_bronze("b").groupBy("_batch_date").count().collect()}
    day = sorted(before)[3]
    store.write_bronze(batches.filter(F.col("_batch_date") == day), "b")
    store.write_bronze(batches.filter(F.col("_batch_date") == day), "b")
    after = {r[0]: r[1] for r in store.read_bronze("b").groupBy("_batch_date").count().collect()}
    assert after == before and sum(after.values()) == batches.count()


def test_new_column_reads_null_in_old_batches(spark, sf001):
    store = _store(spark)
    batches = ingest(Q.feed(spark, sf001, "app_sessions"))
    store.write_bronze(batches.filter("_batch_date < '20260301'").drop("client_os"), "b")
    store.write_bronze(batches.filter("_batch_date >= '20260301'"), "b")
    out = store.read_bronze("b")
    assert out.count() == batches.count()
    assert out.filter("_batch_date < '20260301' AND client_os IS NOT NULL").count() == 0
    assert out.filter("_batch_date >= '20260301'").select("client_os").exceptAll(
        batches.filter("_batch_date >= '20260301'").select("client_os")).count() == 0


def _stops(df):
    """The same rows, on the last of which the job fails."""
    return df.withColumn("v", F.when(F.col("v") == df.agg(F.max("v")).first()[0], F.raise_error(F.lit("stopped"))).otherwise(F.col("v")).cast("int"))


def test_write_that_stops_is_invisible(spark):
    store = _store(spark)
    rows = spark.range(3).selectExpr("cast(id as int) v").repartition(3)
    store.write(rows, SILVER, "t", run_id="first")
    with pytest.raises(Exception, match="stopped"):
        store.write(_stops(rows), SILVER, "t", run_id="second")
    assert store.read(SILVER, "t").count() == 3
    assert store.written_by(SILVER, "t", "first") and not store.written_by(SILVER, "t", "second")


def test_upsert_creates_then_merges(spark):
    store = _store(spark)
    first = spark.createDataFrame([("a", 1), ("b", 2), (None, 9)], "k string, v int")
    store.upsert(first, SILVER, "u", ["k"])
    store.upsert(spark.createDataFrame([("b", 20), ("c", 3)], "k string, v int"), SILVER, "u", ["k"])
    store.upsert(spark.createDataFrame([("b", 20), ("c", 3)], "k string, v int"), SILVER, "u", ["k"])
    assert sorted(map(tuple, store.read(SILVER, "u").collect())) == [("a", 1), ("b", 20), ("c", 3)]


def test_resumed_refresh_equals_clean_run(spark, sf001):
    feeds = RF.parquet_feeds(sf001, RF.ENDPOINT_FEEDS)
    clean = RF.endpoint_refresh(spark, _store(spark), feeds, resume=False)
    store = _store(spark)
    steps = RF._endpoint_steps()
    RF.run_steps(spark, store, steps[:7], feeds, run_id=RF.run_id_for(feeds, RF.DEFAULT_AS_OF, "endpoint"))
    resumed = RF.endpoint_refresh(spark, store, feeds)
    assert resumed == clean
    again = RF.endpoint_refresh(spark, store, feeds, resume=False)
    assert again == clean


def test_unknown_source_writes_nothing(spark, sf001):
    store = _store(spark)
    feeds = RF.parquet_feeds(sf001, RF.ENDPOINT_FEEDS + RF.NETWORK_FEEDS)
    assert RF.refresh_source(spark, store, feeds, "no_such_feed") == []
    out = RF.refresh_source(spark, store, feeds, " DNS_Log_Lines ")
    assert [t for _, t, _ in out] == ["parse_dns_log", "conform_dns_queries", "dns_health_from_queries", "ingestion_status"]


def test_dashboard_reads_stored_marts_for_both_families(spark, sf001):
    from opsmart.plans.serving import Dashboard

    store = _store(spark)
    RF.endpoint_refresh(spark, store, RF.parquet_feeds(sf001, RF.ENDPOINT_FEEDS))
    endpoint = Dashboard(store, "endpoint")
    assert sorted(map(tuple, endpoint.app_kpis().collect())) == sorted(map(tuple, Q.app_kpis(spark, sf001).collect()))
    assert endpoint.platform_summary().count() == 1
    net_store = _store(spark)
    RF.network_refresh(spark, net_store, RF.parquet_feeds(sf001, RF.NETWORK_FEEDS))
    network = Dashboard(net_store, "network")
    for df in (network.app_kpis(), network.device_kpis(), network.network_kpis(), network.issue_kpis(),
               network.sprawl_kpis(), network.domain_status()):
        assert df.count() == 1
    assert network.os_version_share().count() == 0


def test_partitioned_upsert_rewrites_only_touched_days(spark):
    store = _store(spark)
    part = F.col("d")
    first = spark.createDataFrame([("a", 1, "2026-03-01"), ("b", 2, "2026-03-01"), ("c", 3, "2026-03-02")], "k string, v int, d string")
    store.upsert_partitioned(first, SILVER, "p", ["k"], part, "_day", [part])

    def files_of_untouched_day():
        return sorted(f for f in store.read(SILVER, "p").inputFiles() if "_day=2026-03-02" in f)

    before = files_of_untouched_day()
    # "a" moves from 03-01 to 03-03; "d" is new on 03-03.
    batch = spark.createDataFrame([("a", 10, "2026-03-03"), ("d", 4, "2026-03-03")], "k string, v int, d string")
    n = store.upsert_partitioned(batch, SILVER, "p", ["k"], part, "_day", [part])
    store.upsert_partitioned(batch, SILVER, "p", ["k"], part, "_day", [part])
    out = sorted((r.k, r.v, r.d) for r in store.read(SILVER, "p").collect())
    assert n == 4 and out == [("a", 10, "2026-03-03"), ("b", 2, "2026-03-01"), ("c", 3, "2026-03-02"), ("d", 4, "2026-03-03")]
    assert before and files_of_untouched_day() == before
    assert "_day" not in store.read(SILVER, "p").columns


def test_partitioned_upsert_empties_a_partition(spark):
    store = _store(spark)
    part = F.col("d")
    store.upsert_partitioned(spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "k string, v int, d string"), SILVER, "q", ["k"], part, "_d", [part])
    store.upsert_partitioned(spark.createDataFrame([("a", 5, "y")], "k string, v int, d string"), SILVER, "q", ["k"], part, "_d", [part])
    assert sorted((r.k, r.v, r.d) for r in store.read(SILVER, "q").collect()) == [("a", 5, "y"), ("b", 2, "y")]


def test_cut_off_partition_write_loses_no_row(spark):
    store = _store(spark)
    first = spark.createDataFrame([("a", 1, "x"), ("b", 2, "x"), ("c", 3, None)], "k string, v int, d string")
    batch = spark.createDataFrame([("a", 5, "y"), (None, 7, "y")], "k string, v int, d string")
    how = (SILVER, "c", ["k"], F.col("d"), "_d", [F.col("d")])
    store.upsert_partitioned(first, *how)
    with pytest.raises(Exception, match="stopped"):
        store.upsert_partitioned(_stops(batch.where("k is not null")), *how)
    assert sorted((r.k, r.v) for r in store.read(SILVER, "c").collect()) == [("a", 1), ("b", 2), ("c", 3)]
    assert store.upsert_partitioned(batch, *how) == 3
    assert sorted((r.k, r.v) for r in store.read(SILVER, "c").collect()) == [("a", 5), ("b", 2), ("c", 3)]


def test_single_feed_refresh_leaves_other_tables_alone(spark, sf001):
    store = _store(spark)
    feeds = RF.parquet_feeds(sf001, RF.ENDPOINT_FEEDS + RF.NETWORK_FEEDS)
    RF.endpoint_refresh(spark, store, feeds, resume=False)
    before = {name: sorted(store.read(layer, name).inputFiles()) for layer, name in
              (("silver", "conform_tickets"), ("gold", "issues_from_tickets"), ("gold", "app_health_from_sessions"))}
    written = RF.refresh_source(spark, store, feeds, "segment_samples")
    assert [t for _, t, _ in written] == [
        "ingest_segment_samples", "conform_segment_samples", "segment_health_from_samples",
        "root_cause_from_anomalies", "segment_health_hourly", "ingestion_status",
    ]
    after = {name: sorted(store.read(layer, name).inputFiles()) for layer, name in
             (("silver", "conform_tickets"), ("gold", "issues_from_tickets"), ("gold", "app_health_from_sessions"))}
    assert after == before


def test_readiness_reports_missing_marts_as_unreadable(spark, sf001):
    store = _store(spark)
    steps = [s for s in RF._endpoint_steps() if s.name not in ("dns_health_from_queries", "ingestion_status")]
    RF.run_steps(spark, store, steps, RF.parquet_feeds(sf001, RF.ENDPOINT_FEEDS))
    rows = {r.table_name: (r.readable, r.row_count) for r in RF.mart_readiness(spark, store).collect()}
    assert len(rows) == 8
    assert rows["dns_metrics"] == (False, None) and rows["data_source_ingestion_status"] == (False, None)
    assert sum(1 for readable, _ in rows.values() if readable) == 6
