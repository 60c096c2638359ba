"""Shared fixtures: one local Spark session and the feed tables at the test scales."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

DATA_ROOT = os.environ["TEST_DATA_DIR"]
FEEDS = (
    "app_sessions", "segment_samples", "endpoint_reports", "dns_log_lines", "tickets", "alarms", "device_polls",
    "app_transactions", "throughput_samples", "inventory_records", "employees", "employee_requests",
)


def data_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    from opsmart.session import build_session

    ck = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = build_session(
        "opsmart-tests",
        master="local[4]",
        **{"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": ck, "spark.driver.memory": "6g"},
    )
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(ck)
    yield s


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


def norm(v):
    """Comparable form of a result value across engines."""
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, ordered: bool = False):
    """Rows equal as multisets (or in order), floats within a tight tolerance."""
    a = [tuple(norm(v) for v in r) for r in actual]
    e = [tuple(norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    bad = [(x, y) for x, y in zip(a, e) if not (len(x) == len(y) and all(close(p, q) for p, q in zip(x, y)))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
