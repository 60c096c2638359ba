"""Silver conform steps of the network family: alarms, polls, flows, transactions, throughput, inventory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsmart.config import DEFAULT_AS_OF
from opsmart.functions import rules as R
from opsmart.functions.columns import (
    as_of_date,
    epoch_ms_to_seconds_ts,
    ladder,
    parse_iso_ts,
    parse_ts,
    trim_ws,
    upper_trim,
)
from opsmart.functions.usable import usable
from opsmart.operators.conform_endpoint import _stamp, score_health
from opsmart.operators.merge import latest_per_key

# Probe counters stamp their interval as e.g. 2026-02-03 04:05:00.000000 UTC.
PROBE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS 'UTC'"

ALARM_COLUMNS = (
    "event_timestamp", "node", "location", "theater", "ops_center", "quad_code", "alert_group",
    "event_id", "alert_key", "summary", "severity_num", "severity_label", "tally", "acknowledged",
    "service", "node_ip", "remote_ip", "geo_lat", "geo_lon", "first_occurrence", "last_occurrence",
    "is_active",
)


def flatten_alarms(alarms: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Alarm rows with flat fields (nested host fields as fallback), labels and second-precision times.

    ``keep`` passes extra columns.
    """
    kept = alarms.filter(usable("alarms"))
    return kept.select(
        parse_iso_ts("timestamp").alias("event_timestamp"),
        F.coalesce(F.col("node"), F.col("host.hostname")).alias("node"),
        F.coalesce(F.col("location"), F.col("host.location.site.name")).alias("location"),
        F.coalesce(F.col("gms_theater"), F.col("host.location.site.theater")).alias("theater"),
        F.col("gms_operations_center").alias("ops_center"),
        F.col("gms_qcode").alias("quad_code"),
        "alert_group",
        "event_id",
        "alert_key",
        "summary",
        F.col("severity").cast("int").alias("severity_num"),
        ladder(F.col("severity"), R.ALARM_SEVERITY_STEPS, "INFORMATIONAL").alias("severity_label"),
        "tally",
        (F.col("acknowledged") == 1).alias("acknowledged"),
        "service",
        F.col("node_alias").alias("node_ip"),
        F.col("remote_node_alias").alias("remote_ip"),
        F.col("host.geo.lat").alias("geo_lat"),
        F.col("host.geo.lon").alias("geo_lon"),
        epoch_ms_to_seconds_ts("first_occurrence").alias("first_occurrence"),
        epoch_ms_to_seconds_ts("last_occurrence").alias("last_occurrence"),
        F.col("event_action").isin("insert", "update").alias("is_active"),
        *keep,
    )


def alarm_order() -> list[Column]:
    """The latest event of an alarm wins, then the latest occurrence."""
    return [F.col("event_timestamp"), F.col("last_occurrence")]


def conform_alarms(alarms: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Silver alarm table: one row per alert_key (latest event time, then latest last occurrence)."""
    latest = latest_per_key(flatten_alarms(alarms), ["alert_key"], alarm_order())
    return latest.select(*ALARM_COLUMNS, _stamp(processed_at))


def conform_device_polls(polls: DataFrame, processed_at: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flat device polls with one utilisation figure per poll and a health label; ``keep`` passes extra columns."""
    kept = polls.filter(usable("device_polls"))
    util = F.coalesce(F.col("metrics.utilization"), F.col("metrics.cpu_utilization_last_min")).cast("double")
    return kept.select(
        parse_iso_ts("timestamp").alias("event_timestamp"),
        parse_iso_ts("cycle_timestamp").alias("cycle_timestamp"),
        F.col("host.hostname").alias("device_name"),
        F.col("host.ip").alias("device_ip"),
        F.col("host.quadcode").alias("quad_code"),
        F.col("host.location.site_name").alias("site_name"),
        F.col("host.location.theater").alias("theater"),
        F.col("host.location.country").alias("country"),
        F.col("host.geo_location.lat").alias("geo_lat"),
        F.col("host.geo_location.lon").alias("geo_lon"),
        "metric_family",
        F.col("metric_family_display_name").alias("metric_family_display"),
        "component_name",
        F.col("equipt_type").alias("equip_type"),
        "dcm_id",
        "poll_rate_ms",
        util.alias("utilization"),
        ladder(
            util, ((">=", R.UTIL_CRITICAL_AT, "CRITICAL"), (">=", R.UTIL_DEGRADED_AT, "DEGRADED")), "HEALTHY"
        ).alias("health_status"),
        _stamp(processed_at),
        *keep,
    )


# Flow fields that keep their value: (feed column, output name, type).
FLOW_FIELDS = (
    ("host_name", "host_name", "string"),
    ("host_ip", "host_ip", "string"),
    ("source_ip", "src_ip", "string"),
    ("destination_ip", "dst_ip", "string"),
    ("source_port", "src_port", "bigint"),
    ("destination_port", "dst_port", "bigint"),
    ("network_bytes", "network_bytes", "bigint"),
    ("network_packets", "network_packets", "bigint"),
    ("network_transport", "transport", "string"),
    ("network_type", "network_type", "string"),
    ("network_direction", "direction", "string"),
    ("flow_locality", "locality", "string"),
    ("flow_template_id", "template_id", "bigint"),
    ("flow_export_version_name", "flow_version", "string"),
    ("event_reason", "event_reason", "string"),
)
LARGE_FLOW_BYTES = 1_000_000


def conform_flows(
    flows: DataFrame, large_flow_bytes: int = LARGE_FLOW_BYTES, processed_at: Column | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Typed flows with public and large-flow flags; ``keep`` passes extra columns.

    The feed's types are found from its data, so each field is cast; a value that does not fit is NULL.
    """
    kept = flows.filter(usable("flows"))
    typed = [F.col(src).try_cast(t).alias(dst) for src, dst, t in FLOW_FIELDS]
    return kept.select(
        epoch_ms_to_seconds_ts(F.col("event_created")).alias("event_timestamp"),
        *typed,
        (F.col("flow_locality") == "public").alias("is_public"),
        (F.col("network_bytes").try_cast("bigint") > large_flow_bytes).alias("is_large_flow"),
        F.col("observer_ingress_interface_id").try_cast("bigint").alias("ingress_iface"),
        F.col("observer_egress_interface_id").try_cast("bigint").alias("egress_iface"),
        _stamp(processed_at),
        *keep,
    )


def conform_app_transactions(tx: DataFrame, processed_at: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per-interval response time, error and timeout rates and a derived experience score; ``keep`` passes extra columns."""
    kept = tx.filter(usable("app_transactions"))
    zero = F.lit(0)
    ok = F.coalesce(F.col("successful_transactions"), zero)
    failed = F.coalesce(F.col("failed_transactions"), zero)
    timeouts = F.coalesce(F.col("timeouts"), zero)
    base = kept.select(
        parse_ts("timestamp", PROBE_TIME_FORMAT).alias("event_timestamp"),
        trim_ws("application_name").alias("application_name"),
        trim_ws("application_group").alias("application_group"),
        "device_alias",
        F.col("device_interface_alias").alias("interface_alias"),
        F.col("client_host_ip_address").alias("client_ip"),
        F.col("server_host_ip_address").alias("server_ip"),
        "server_port",
        "vlan_id",
        ok.cast("bigint").alias("successful_transactions"),
        failed.cast("bigint").alias("failed_transactions"),
        timeouts.cast("bigint").alias("timeouts"),
        F.coalesce(F.col("peak_response_time"), zero).cast("bigint").alias("peak_response_time_ms"),
        F.coalesce(F.col("total_response_time"), zero).cast("bigint").alias("total_response_time_ms"),
        F.when(ok == 0, F.lit(0.0))
        .otherwise(F.col("total_response_time").cast("double") / ok.cast("double"))
        .alias("avg_response_time_ms"),
        F.when(ok + failed == 0, F.lit(0.0))
        .otherwise(F.lit(100.0) * failed / (ok + failed).cast("double"))
        .alias("error_rate"),
        F.when(ok == 0, F.lit(0.0)).otherwise(F.lit(100.0) * timeouts / ok.cast("double")).alias("timeout_rate"),
        *keep,
    )
    penalty = ladder(F.col("avg_response_time_ms"), R.RESPONSE_PENALTY_STEPS, 0.0)
    raw_score = F.lit(100.0) - F.lit(2.0) * F.col("error_rate") - F.lit(3.0) * F.col("timeout_rate") - penalty
    score = F.greatest(F.lit(0.0), F.least(F.lit(100.0), raw_score))
    return base.select(
        "*",
        score.alias("experience_score"),
        score_health(score).alias("health_status"),
        _stamp(processed_at),
    )


def conform_throughput(
    samples: DataFrame, congestion_peak_bytes: int = R.CONGESTION_PEAK_BYTES, processed_at: Column | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Interface throughput with in-plus-out totals and a congestion flag; ``keep`` passes extra columns."""
    kept = samples.filter(usable("throughput_samples"))
    return kept.select(
        parse_ts("timestamp", PROBE_TIME_FORMAT).alias("event_timestamp"),
        "device_alias",
        F.col("device_interface_alias").alias("interface_alias"),
        "application",
        "application_group",
        "vlan_id",
        "octets_in",
        "octets_out",
        "packets_in",
        "packets_out",
        "peak_bytes_out",
        (F.col("octets_in") + F.col("octets_out")).alias("total_bytes"),
        (F.col("packets_in") + F.col("packets_out")).alias("total_packets"),
        (F.col("peak_bytes_out") > congestion_peak_bytes).alias("is_congested"),
        _stamp(processed_at),
        *keep,
    )


def with_inventory_age(inventory: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Inventory with the days since each record's update and its health score as of a time."""
    days = F.col("days_since_update")
    health = (
        F.when(~F.col("is_up"), F.lit(R.INVENTORY_DOWN_SCORE))
        .when(days > R.INVENTORY_AGE_STEPS[0][1], F.lit(R.INVENTORY_AGE_STEPS[0][2]))
        .when(days > R.INVENTORY_AGE_STEPS[1][1], F.lit(R.INVENTORY_AGE_STEPS[1][2]))
        .otherwise(F.lit(R.INVENTORY_DEFAULT_SCORE))
    )
    return inventory.withColumn("days_since_update", F.datediff(as_of_date(as_of), "last_update")).withColumn("health_score", health)


INVENTORY_COLUMNS = (
    "device_name", "element", "admin_status", "op_status", "data_source", "last_update", "days_since_update", "is_up",
    "is_operational", "version", "ip_address", "node_type", "bandwidth", "part_number", "description", "serial_number",
    "hw_rev", "fw_rev", "health_score",
)


def conform_inventory(
    records: DataFrame, as_of=DEFAULT_AS_OF, processed_at: Column | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Three-kind inventory with normalised statuses, defaults, age and a health score; ``keep`` passes extra columns."""
    kept = records.filter(usable("inventory_records"))
    admin = upper_trim("admin_status")
    op = F.coalesce(upper_trim("op_status"), F.lit("N/A"))
    rows = kept.select(
        trim_ws("device_name").alias("device_name"),
        trim_ws("element").alias("element"),
        admin.alias("admin_status"),
        op.alias("op_status"),
        "data_source",
        F.to_date(F.try_to_timestamp(F.col("last_update").cast("string"), F.lit("yyyyMMdd"))).alias("last_update"),
        (admin == "UP").alias("is_up"),
        (op == "O").alias("is_operational"),
        F.coalesce(F.col("version"), F.lit("UNKNOWN")).alias("version"),
        "ip_address",
        F.coalesce(F.col("node_type"), F.lit("N/A")).alias("node_type"),
        F.coalesce(F.col("bandwidth").try_cast("double"), F.lit(0.0)).alias("bandwidth"),
        F.col("part_num").alias("part_number"),
        "description",
        F.col("serial_num").alias("serial_number"),
        "hw_rev",
        "fw_rev",
        *keep,
    )
    return with_inventory_age(rows, as_of).select(*INVENTORY_COLUMNS, _stamp(processed_at), *keep)
