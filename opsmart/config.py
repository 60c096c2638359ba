"""Shared defaults: the as-of time every job is evaluated at and table names."""

from __future__ import annotations

import datetime as _dt

# Feeds cover 2026-02-01 .. 2026-03-31; results are evaluated as of this instant (UTC).
DEFAULT_AS_OF = _dt.datetime(2026, 4, 1, 0, 0, 0)

ENDPOINT_FEEDS = ("app_sessions", "segment_samples", "endpoint_reports", "dns_log_lines", "tickets")
NETWORK_FEEDS = ("alarms", "device_polls", "app_transactions", "throughput_samples", "inventory_records")
MONITORING_FEEDS = ("flows", "infra_alerts")
ALL_FEEDS = ENDPOINT_FEEDS + NETWORK_FEEDS + MONITORING_FEEDS

# Names under which the dashboards read the eight gold marts.
DASHBOARD_MARTS = (
    "app_health_summary",
    "network_performance_summary",
    "packet_loss_root_cause",
    "device_health_summary",
    "dns_metrics",
    "top_issues_summary",
    "version_sprawl_summary",
    "data_source_ingestion_status",
)


def as_of_value(as_of: _dt.datetime | str | None) -> _dt.datetime:
    """Normalise an as-of argument to a naive UTC datetime."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, str):
        return _dt.datetime.fromisoformat(as_of.replace("Z", "")).replace(tzinfo=None)
    if as_of.tzinfo is not None:
        return as_of.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return as_of
