"""Every query with oracle SQL returns the same rows as that SQL run by DuckDB,
on the sf0.01 tables and on the small tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import functools

import duckdb
import pytest

from opsmart.oracles import oracle_queries
from opsmart.plans import queries as Q
from tests.conftest import FEEDS, assert_same_rows, data_dir

ORACLES = oracle_queries()
# Entry point per oracle name where the names differ.
ENTRY = {"parse_dns_log": "parse_dns_log_lines"}
# Queries whose SQL fixes the row order.
ORDERED = {
    "degraded_apps", "issues_by_category", "dept_salary_summary", "location_headcount", "salary_band_distribution",
    "employee_page", "compliance_by_type", "os_distribution", "stale_noncompliant_devices", "worst_sprawl",
    "os_version_share", "network_trend", "critical_open_issues", "employee_search", "dns_server_list",
    "slowest_dns_servers", "top_root_causes", "segment_list", "trending_issues", "top_issue_patterns",
    "app_trend", "device_page", "app_list", "versions_by_footprint",
}
SCALES = ("sf0.01", "odd")


@functools.lru_cache(maxsize=None)
def _duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_oracle_sql(spark, name, scale):
    folder = data_dir(scale)
    expected = _duck(folder).execute(ORACLES[name])
    columns = [d[0] for d in expected.description]
    rows = expected.fetchall()
    df = getattr(Q, ENTRY.get(name, name))(spark, folder)
    actual = df.select(*columns).collect()
    assert_same_rows(actual, rows, ordered=name in ORDERED)
