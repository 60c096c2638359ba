"""Streaming loads end in the same state as the batch conform steps, across a restart."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from opsmart.operators import conform_endpoint as CE
from opsmart.operators import marts_endpoint as ME
from opsmart.sources.schemas import feed_schema
from opsmart.sources.tables import GOLD, TableStore
from opsmart.streaming import alarms as SA
from opsmart.streaming import sessions as SS


def _root(spark):
    return f"{spark.conf.get('spark.checkpoint.dir')}/stream-{uuid.uuid4().hex[:8]}"


def _write_day(spark, rows, feed, folder, day):
    """One feed file per day; later days get later modification times so they arrive later."""
    schema = feed_schema(feed)
    df = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
    path = f"{folder}/day={day}"
    df.coalesce(1).write.parquet(path)
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(path)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stamp = 1_700_000_000_000 + int(day) * 60_000
    for f in fs.listStatus(base):
        fs.setTimes(f.getPath(), stamp, stamp)


def _session(sid, ts, score, day, app="App"):
    # Made-up session samples for the test.
    return {"timestamp": ts, "app_name": app, "session_id": sid, "response_time_ms": 100, "experience_score": score,
            "error_code": "NONE", "user_email": "u@x.example", "source_file": f"app_sessions_202603{day}.jsonl"}


def _sessions_by_day():
    return {
        "01": [_session("a", "2026-03-01T10:00:00Z", 80.0, "01"), _session("b", "2026-03-01T11:00:00Z", 40.0, "01")],
        "02": [_session("a", "2026-02-28T09:00:00Z", 60.0, "02"), _session("c", "2026-03-02T12:00:00Z", 75.0, "02")],
        "03": [_session("b", "2026-03-03T08:00:00Z", 90.0, "03"), _session("d", None, 55.0, "03")],
    }


def _same(a, b, drop=("_processed_at",)):
    cols = [c for c in a.columns if c not in drop]
    x, y = a.select(*cols), b.select(*cols)
    return x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0


def test_session_upsert_stream_equals_daily_merges(spark):
    root = _root(spark)
    days = _sessions_by_day()
    store = TableStore(spark, f"{root}/tables")
    _write_day(spark, days["01"] + [], "app_sessions", f"{root}/feed", "01")
    SS.session_upsert_stream(spark, f"{root}/feed", store, f"{root}/ck")
    for d in ("02", "03"):
        _write_day(spark, days[d], "app_sessions", f"{root}/feed", d)
    SS.session_upsert_stream(spark, f"{root}/feed", store, f"{root}/ck")
    all_rows = [r for d in ("01", "02", "03") for r in days[d]]
    schema = feed_schema("app_sessions")
    batch = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in all_rows], schema)
    expected = CE.conform_app_sessions_by_batch(batch)
    state = SS.read_session_state(store)
    assert _same(state, expected)
    # Session "a" was re-sent on day 02 with an older time: the later file wins.
    assert {r.session_id: r.experience_score for r in state.collect()}["a"] == 60.0


def test_hourly_stream_drops_only_rows_beyond_lateness(spark):
    root = _root(spark)
    days = _sessions_by_day()
    store = TableStore(spark, f"{root}/tables")
    for d in ("01", "02", "03"):
        _write_day(spark, days[d], "app_sessions", f"{root}/feed", d)
    SS.app_health_hourly_stream(spark, f"{root}/feed", store, f"{root}/ck", lateness=dt.timedelta(days=5))
    schema = feed_schema("app_sessions")
    rows = [r for d in ("01", "02", "03") for r in days[d]]
    batch = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
    expected = ME.app_health_hourly(CE.conform_app_sessions(batch))
    assert _same(store.read(GOLD, SS.HOURLY_TABLE), expected)

    strict_root = _root(spark)
    strict = TableStore(spark, f"{strict_root}/tables")
    for d in ("01", "02"):
        _write_day(spark, days[d], "app_sessions", f"{strict_root}/feed", d)
    SS.app_health_hourly_stream(spark, f"{strict_root}/feed", strict, f"{strict_root}/ck", lateness=dt.timedelta(hours=1))
    hours = {r.timestamp for r in strict.read(GOLD, SS.HOURLY_TABLE).collect()}
    # Day 02 re-sends session "a" 25 hours before the latest time seen on day 01: dropped as late.
    assert dt.datetime(2026, 2, 28, 9) not in hours and dt.datetime(2026, 3, 1, 10) in hours


@pytest.mark.parametrize("stopped", [SS.HOURLY_TABLE, SS.STREAM_SESSIONS, SS.SEEN_TABLE])
def test_hourly_batch_repeated_after_a_stop_gives_the_batch_result(spark, monkeypatch, stopped):
    store = TableStore(spark, f"{_root(spark)}/tables")
    schema = feed_schema("app_sessions")
    first, second = ([_session("a", f"2026-03-0{day}T1{day}:00:00Z", 80.0, f"0{day}")] for day in (1, 2))
    first, second, both = (
        spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema) for rows in (first, second, first + second))
    SS.merge_hourly_batch(store, first, dt.timedelta(days=5))

    def stopping(write):
        def call(df, layer, name, *rest):
            if name == stopped:
                raise OSError("stopped")
            return write(df, layer, name, *rest)
        return call

    with monkeypatch.context() as patch:
        patch.setattr(store, "write", stopping(store.write))
        patch.setattr(store, "replace_partitions", stopping(store.replace_partitions))
        with pytest.raises(OSError):
            SS.merge_hourly_batch(store, second, dt.timedelta(days=5))
    SS.merge_hourly_batch(store, second, dt.timedelta(days=5))
    assert _same(store.read(GOLD, SS.HOURLY_TABLE), ME.app_health_hourly(CE.conform_app_sessions(both)))


def _session_rows(spark, *rows):
    schema = feed_schema("app_sessions")
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_hourly_batch_runs_no_more_tasks_than_its_rows_need(spark):
    store = TableStore(spark, f"{_root(spark)}/tables")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    group = uuid.uuid4().hex
    SS.merge_hourly_batch(store, _session_rows(spark, _session("a", "2026-03-01T10:00:00Z", 80.0, "01")), dt.timedelta(days=5))
    spark.conf.set("spark.sql.shuffle.partitions", "61")
    spark.sparkContext.setJobGroup(group, "a micro-batch")
    try:
        SS.merge_hourly_batch(store, _session_rows(spark, _session("a", "2026-03-02T10:00:00Z", 60.0, "02")), dt.timedelta(days=5))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages if s) < 61
    assert [r.timestamp for r in store.read(GOLD, SS.HOURLY_TABLE).collect()] == [dt.datetime(2026, 3, 2, 10)]


def test_session_batch_is_merged_without_counting_the_table(spark, monkeypatch):
    store = TableStore(spark, f"{_root(spark)}/tables")
    monkeypatch.setattr(store, "row_count", lambda *_: pytest.fail("counted"))
    first = [_session("a", "2026-03-01T10:00:00Z", 80.0, "01"), _session("a", "2026-03-01T09:00:00Z", 70.0, "01")]
    second = [_session("a", "2026-02-28T09:00:00Z", 60.0, "02"), _session("a", "2026-02-27T09:00:00Z", 50.0, "02")]
    for rows in (first, second):
        SS.merge_session_batch(store, _session_rows(spark, *rows))
    assert [r.experience_score for r in SS.read_session_state(store).collect()] == [60.0]


def test_alarm_batch_is_merged_without_counting_the_table(spark, monkeypatch):
    store = TableStore(spark, f"{_root(spark)}/tables")
    monkeypatch.setattr(store, "row_count", lambda *_: pytest.fail("counted"))
    schema = feed_schema("alarms")
    # Made-up alarm events for the test.
    alarms = [{"timestamp": f"2026-03-0{day}T00:00:00Z", "severity": 4, "alert_key": "k", "summary": str(day)} for day in (2, 3, 1)]
    for rows in (alarms[:2], alarms[2:]):
        SA.merge_alarm_batch(store, spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema))
    assert [r.summary for r in SA.read_alarm_state(store).collect()] == ["3"]


def test_alarm_stream_keeps_newest_state(spark):
    root = _root(spark)
    store = TableStore(spark, f"{root}/tables")

    def alarm(key, ts, summary, day):
        # Made-up alarm events for the test.
        return {"timestamp": ts, "severity": 4, "alert_key": key, "summary": summary, "event_action": "update",
                "last_occurrence": 1_770_000_000_000, "source_file": f"alarms_202603{day}.json"}

    _write_day(spark, [alarm("k1", "2026-03-02T00:00:00Z", "new", "01")], "alarms", f"{root}/feed", "01")
    SA.alarm_state_stream(spark, f"{root}/feed", store, f"{root}/ck")
    _write_day(spark, [alarm("k1", "2026-03-01T00:00:00Z", "late", "02"), alarm("k2", "2026-03-01T05:00:00Z", "x", "02"), alarm("k3", None, "dropped", "02")],
               "alarms", f"{root}/feed", "02")
    SA.alarm_state_stream(spark, f"{root}/feed", store, f"{root}/ck")
    state = {r.alert_key: r.summary for r in SA.read_alarm_state(store).collect()}
    assert state == {"k1": "new", "k2": "x"}


def test_landing_stream_is_exactly_once(spark):
    root = _root(spark)
    days = _sessions_by_day()
    _write_day(spark, days["01"], "app_sessions", f"{root}/feed", "01")
    SS.ingest_session_stream(spark, f"{root}/feed", f"{root}/bronze", f"{root}/ck")
    SS.ingest_session_stream(spark, f"{root}/feed", f"{root}/bronze", f"{root}/ck")
    _write_day(spark, days["02"], "app_sessions", f"{root}/feed", "02")
    SS.ingest_session_stream(spark, f"{root}/feed", f"{root}/bronze", f"{root}/ck")
    landed = SS.read_landed_sessions(spark, f"{root}/bronze")
    assert landed.count() == 4
    assert sorted(r._batch_date for r in landed.select("_batch_date").distinct().collect()) == ["20260301", "20260302"]
