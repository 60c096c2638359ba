"""Which feed records are usable: for each feed, what a record must have to reach the silver tables.

The conform steps filter by these rules, and the quality report names the first one that a rejected record breaks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _present(column: str) -> tuple[str, Column]:
    return f"{column} is missing", F.col(column).isNotNull()


def _filled(column: str) -> tuple[str, Column]:
    return f"{column} is missing", F.col(column).isNotNull() & (F.col(column) != "")


def rules(feed: str) -> list[tuple[str, Column]]:
    """(reason for rejection, condition that a usable record meets), in the order in which reasons are given."""
    if feed == "app_sessions":
        return [("experience_score is not from 0 to 100", F.col("experience_score").between(0, 100)),
                ("response_time_ms is not positive", F.col("response_time_ms") > 0), _present("session_id")]
    if feed == "segment_samples":
        return [_present("packet_loss_pct"), ("latency_ms is not positive", F.col("latency_ms") > 0)]
    if feed == "dns_queries":
        return [_filled("dns_server"), _filled("query_domain")]
    needed = {
        "endpoint_reports": ("device_id",), "tickets": ("case_number",), "alarms": ("severity", "timestamp", "alert_key"),
        "device_polls": ("timestamp",), "app_transactions": ("application_name", "timestamp"),
        "throughput_samples": ("device_alias",), "inventory_records": ("device_name",), "flows": ("event_created",),
        "infra_alerts": ("alert_id",),
    }
    return [_present(column) for column in needed[feed]]


def usable(feed: str) -> Column:
    return reduce(lambda a, b: a & b, (ok for _, ok in rules(feed)))


def rejection(feed: str) -> Column:
    """The reason why a record is not usable, or NULL."""
    return F.coalesce(*(F.when(~F.coalesce(ok, F.lit(False)), F.lit(reason)) for reason, ok in rules(feed)))
