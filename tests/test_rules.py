"""Threshold ladders, NULL rules and derived figures on hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from opsmart.operators import conform_endpoint as CE
from opsmart.operators import conform_network as CN
from opsmart.operators import marts_endpoint as ME
from opsmart.operators import workforce as W
from opsmart.sources.schemas import feed_schema


def _rows(spark, feed, rows):
    schema = feed_schema(feed)
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def _session(i, score, rt=100, ts="2026-03-01T10:00:00.000Z", app="App", email=" A@X.example ", err="NONE", crash=False):
    return {
        "timestamp": ts, "app_name": app, "user_email": email, "session_id": f"s{i}", "response_time_ms": rt,
        "experience_score": score, "error_code": err, "crash_flag": crash, "source_file": "app_sessions_20260301.jsonl",
    }


def test_session_filters_and_labels(spark):
    rows = [
        _session(1, 49.99), _session(2, 50.0), _session(3, 69.99), _session(4, 70.0),
        _session(5, 101.0), _session(6, -1.0), _session(7, 80.0, rt=0), _session(8, 80.0, rt=None),
        {**_session(9, 80.0), "session_id": None},
        _session(10, 80.0, err="none"), _session(11, 80.0, err=None),
    ]
    out = {r.session_id: r for r in CE.conform_app_sessions(_rows(spark, "app_sessions", rows)).collect()}
    assert set(out) == {"s1", "s2", "s3", "s4", "s10", "s11"}
    assert [out[k].health_status for k in ("s1", "s2", "s3", "s4")] == ["CRITICAL", "DEGRADED", "DEGRADED", "HEALTHY"]
    assert out["s10"].has_error is True and out["s11"].has_error is None and out["s1"].has_error is False
    assert out["s1"].user_email == "a@x.example"


def test_session_latest_row_wins_and_null_time_ranks_first(spark):
    rows = [
        _session(1, 60.0, ts="2026-03-01T10:00:00.000Z"),
        _session(1, 90.0, ts="2026-03-02T10:00:00.000Z"),
        _session(1, 10.0, ts=None),
        _session(2, 40.0, ts="2026-03-01 09:05"),
    ]
    out = {r.session_id: r for r in CE.conform_app_sessions(_rows(spark, "app_sessions", rows)).collect()}
    assert out["s1"].experience_score == 90.0
    assert out["s2"].event_timestamp == dt.datetime(2026, 3, 1, 9, 5)


def test_mean_score_rounding_to_healthy(spark):
    rows = [_session(1, 69.92), _session(2, 70.0)]
    mart = ME.app_health_from_sessions(CE.conform_app_sessions(_rows(spark, "app_sessions", rows))).collect()[0]
    assert mart.experience_score == 70.0 and mart.health_status == "HEALTHY"
    assert mart.primary_cause is None and mart.degradation_pct == 0.0
    assert mart.active_user_count == 1 and mart.app_category == "OTHER"


def test_segment_ladder_on_rounded_loss(spark):
    base = {"segment_id": " SEG-1 ", "segment_type": "WAN", "latency_ms": 10.0, "source_file": "segment_samples_20260301.csv"}
    rows = [
        {**base, "packet_loss_pct": 1.0004}, {**base, "packet_loss_pct": 1.0006}, {**base, "packet_loss_pct": 2.0},
        {**base, "packet_loss_pct": 2.0006, "anomaly_flag": True, "anomaly_type": None},
        {**base, "packet_loss_pct": None}, {**base, "packet_loss_pct": 1.0, "latency_ms": -1.0},
    ]
    out = CE.conform_segment_samples(_rows(spark, "segment_samples", rows)).orderBy("packet_loss_pct").collect()
    assert [r.health_status for r in out] == ["HEALTHY", "DEGRADED", "DEGRADED", "CRITICAL"]
    assert [r.root_cause for r in out] == ["NONE", "NONE", "NONE", None]
    assert out[0].segment_id == "SEG-1"


def test_endpoint_checkin_risk_and_support(spark):
    def rep(i, days, version):
        ts = (dt.datetime(2026, 4, 1) - dt.timedelta(days=days)).strftime("%Y-%m-%dT%H:%M:%S.000Z") if days is not None else None
        return {"device_id": f"d{i}", "timestamp": "2026-03-31T00:00:00.000Z", "last_check_in": ts, "os_version": version,
                "source_file": "endpoint_reports_20260331.jsonl"}
    rows = [rep(1, 7, "7 SP1"), rep(2, 8, "11 23H2"), rep(3, 30, " 14 "), rep(4, 31, None), rep(5, None, "10")]
    out = {r.device_id: r for r in CE.conform_endpoints(_rows(spark, "endpoint_reports", rows)).collect()}
    assert [out[f"d{i}"].checkin_risk for i in range(1, 6)] == ["LOW", "MEDIUM", "MEDIUM", "HIGH", "LOW"]
    assert out["d1"].is_os_supported is False and out["d2"].is_os_latest is True and out["d3"].is_os_latest is True
    assert out["d4"].is_os_supported is None and out["d5"].days_since_checkin is None


def test_transaction_score_penalties_and_zero_divisors(spark):
    base = {"timestamp": "2026-03-01 10:00:00.000000 UTC", "application_name": " App ", "source_file": "x_20260301.json"}
    rows = [
        {**base, "successful_transactions": 10, "total_response_time": 5000},    # avg 500 -> no penalty
        {**base, "successful_transactions": 10, "total_response_time": 5010},    # avg 501 -> 5
        {**base, "successful_transactions": 10, "total_response_time": 20010},   # avg 2001 -> 30
        {**base, "successful_transactions": 0, "failed_transactions": 0, "total_response_time": 100},
        {**base, "successful_transactions": 4, "total_response_time": None, "failed_transactions": 1, "timeouts": 1},
    ]
    out = CN.conform_app_transactions(_rows(spark, "app_transactions", rows)).collect()
    assert [r.experience_score for r in out[:3]] == [100.0, 95.0, 70.0]
    assert out[3].avg_response_time_ms == 0.0 and out[3].error_rate == 0.0 and out[3].timeout_rate == 0.0
    assert out[4].avg_response_time_ms is None and out[4].error_rate == 20.0 and out[4].timeout_rate == 25.0
    assert out[4].experience_score == 0.0  # 100 - 2*20 - 3*25 clamps at zero
    assert out[0].application_name == "App"


def test_inventory_health_score_ladder(spark):
    def rec(age, admin="UP"):
        day = (dt.date(2026, 4, 1) - dt.timedelta(days=age)).strftime("%Y%m%d")
        return {"device_name": "sw", "admin_status": admin, "last_update": int(day), "data_source": "INV_SYSTEM",
                "source_file": "inventory_records_20260331.json"}
    rows = [rec(90), rec(91), rec(180), rec(181), rec(10, " down"), {"device_name": "x", "last_update": 20261399,
            "bandwidth": "n/a", "source_file": "i_20260301.json"}]
    out = CN.conform_inventory(_rows(spark, "inventory_records", rows)).collect()
    assert [r.health_score for r in out] == [95.0, 75.0, 75.0, 60.0, 10.0, 95.0]
    assert out[5].last_update is None and out[5].bandwidth == 0.0 and out[5].op_status == "N/A"
    assert out[5].is_operational is False and out[5].version == "UNKNOWN"


def test_salary_bands_at_bounds(spark):
    df = spark.createDataFrame([(None,), (49999.99,), (50000.0,), (80000.0,), (120000.0,), (180000.0,)], "salary double")
    bands = [r[0] for r in df.select(W.salary_band(F.col("salary"))).collect()]
    assert bands == ["BAND_1_ENTRY", "BAND_1_ENTRY", "BAND_2_MID", "BAND_3_SENIOR", "BAND_4_LEAD", "BAND_5_EXEC"]


def test_empty_marts_give_one_kpi_row(spark):
    from opsmart.operators import kpis as K

    empty = spark.createDataFrame([], ME.app_health_from_sessions(
        CE.conform_app_sessions(_rows(spark, "app_sessions", [_session(1, 80.0)]))).schema)
    row = K.app_kpis(empty).collect()
    assert len(row) == 1 and row[0].total_users == 0 and row[0].avg_score is None
