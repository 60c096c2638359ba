"""Silver conform steps of the endpoint family: sessions, segments, devices, DNS, tickets, alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsmart.config import DEFAULT_AS_OF
from opsmart.functions import rules as R
from opsmart.functions.columns import (
    as_of_date,
    batch_date_of,
    ladder,
    lookup,
    lower_trim,
    parse_iso_ts,
    parse_ts,
    trim_ws,
    upper_trim,
)
from opsmart.functions.usable import usable
from opsmart.operators.merge import latest_per_key


def _stamp(processed_at: Column | None) -> Column:
    return (processed_at if processed_at is not None else F.current_timestamp()).alias("_processed_at")


def score_health(score: Column) -> Column:
    """<50 CRITICAL, <70 DEGRADED, else HEALTHY (NULL gives HEALTHY)."""
    return ladder(
        score,
        (("<", R.SCORE_CRITICAL_BELOW, "CRITICAL"), ("<", R.SCORE_DEGRADED_BELOW, "DEGRADED")),
        "HEALTHY",
    )


def loss_health(loss: Column) -> Column:
    """>2 CRITICAL, >1 DEGRADED, else HEALTHY."""
    return ladder(
        loss,
        ((">", R.LOSS_CRITICAL_ABOVE, "CRITICAL"), (">", R.LOSS_DEGRADED_ABOVE, "DEGRADED")),
        "HEALTHY",
    )


def checkin_risk(days: Column) -> Column:
    return ladder(
        days,
        ((">", R.CHECKIN_HIGH_ABOVE_DAYS, "HIGH"), (">", R.CHECKIN_MEDIUM_ABOVE_DAYS, "MEDIUM")),
        "LOW",
    )


SESSION_COLUMNS = (
    "session_id", "event_timestamp", "app_name", "user_id", "user_email", "device_id", "device_name",
    "response_time_ms", "page_load_ms", "experience_score", "crash_flag", "error_code", "client_os",
    "location", "network_segment", "data_source", "is_crash", "has_error", "health_status",
)


def clean_app_sessions(sessions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Filter and normalise session rows (no deduplication); ``keep`` passes extra columns."""
    kept = sessions.filter(usable("app_sessions"))
    return kept.select(
        "session_id",
        parse_iso_ts("timestamp").alias("event_timestamp"),
        trim_ws("app_name").alias("app_name"),
        "user_id",
        lower_trim("user_email").alias("user_email"),
        "device_id",
        "device_name",
        "response_time_ms",
        "page_load_ms",
        "experience_score",
        "crash_flag",
        "error_code",
        "client_os",
        trim_ws("location").alias("location"),
        "network_segment",
        "data_source",
        F.col("crash_flag").alias("is_crash"),
        (F.col("error_code") != F.lit("NONE")).alias("has_error"),
        score_health(F.col("experience_score")).alias("health_status"),
        *keep,
    )


def conform_app_sessions(
    sessions: DataFrame, processed_at: Column | None = None, columns: tuple[str, ...] | None = None
) -> DataFrame:
    """Silver session table: cleaned rows, one per session_id (latest event time wins).

    ``columns`` limits the carried columns (key and event time are always kept) when only
    some are needed downstream, so the scan reads only those.
    """
    rows = clean_app_sessions(sessions)
    if columns is not None:
        wanted = {"session_id", "event_timestamp", *columns}
        keep = [c for c in SESSION_COLUMNS if c in wanted]
        latest = latest_per_key(rows.select(*keep), ["session_id"], [F.col("event_timestamp")])
        return latest.select(*keep, _stamp(processed_at))
    latest = latest_per_key(rows, ["session_id"], [F.col("event_timestamp")])
    return latest.select(*SESSION_COLUMNS, _stamp(processed_at))


def conform_app_sessions_by_batch(sessions: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Silver session table built as daily files merged in file-date order.

    A session re-sent in a later file replaces the earlier one even when its
    event time is older; within one file the latest event time wins.
    """
    rows = clean_app_sessions(sessions, keep=(batch_date_of("source_file").alias("_batch"),))
    latest = latest_per_key(rows, ["session_id"], [F.col("_batch"), F.col("event_timestamp")])
    return latest.select(*SESSION_COLUMNS, _stamp(processed_at))


SEGMENT_COLUMNS = (
    "event_timestamp", "segment_id", "segment_type", "location", "src_ip", "dst_ip", "protocol",
    "bytes_in", "bytes_out", "packet_loss_pct", "latency_ms", "jitter_ms", "bandwidth_util_pct",
    "anomaly_flag", "anomaly_type", "data_source", "health_status", "root_cause",
)


def conform_segment_samples(samples: DataFrame, processed_at: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Usable segment samples with rounded loss/latency, health label and anomaly cause; ``keep`` passes extra columns."""
    kept = samples.filter(usable("segment_samples"))
    rounded = kept.select(
        parse_iso_ts("timestamp").alias("event_timestamp"),
        trim_ws("segment_id").alias("segment_id"),
        "segment_type",
        trim_ws("location").alias("location"),
        "src_ip",
        "dst_ip",
        "protocol",
        "bytes_in",
        "bytes_out",
        F.round("packet_loss_pct", 3).alias("packet_loss_pct"),
        F.round("latency_ms", 1).alias("latency_ms"),
        "jitter_ms",
        "bandwidth_util_pct",
        "anomaly_flag",
        "anomaly_type",
        "data_source",
        *keep,
    )
    return rounded.select(
        *SEGMENT_COLUMNS[:-2],
        loss_health(F.col("packet_loss_pct")).alias("health_status"),
        F.when(F.col("anomaly_flag"), F.col("anomaly_type")).otherwise(F.lit("NONE")).alias("root_cause"),
        _stamp(processed_at),
        *keep,
    )


ENDPOINT_COLUMNS = (
    "device_id", "event_timestamp", "device_name", "device_type", "os_name", "os_version",
    "compliance_state", "last_check_in", "assigned_user", "location", "encryption_enabled",
    "firewall_enabled", "antivirus_enabled", "antivirus_definition_date", "health_score",
    "management_agent", "enrollment_status", "patch_level", "jailbroken", "data_source",
    "is_os_supported", "is_os_latest", "days_since_checkin", "checkin_risk",
)


def clean_endpoints(reports: DataFrame, as_of=DEFAULT_AS_OF, keep: tuple[str, ...] = ()) -> DataFrame:
    """Normalised device snapshots with support, latest-version and check-in risk flags."""
    kept = reports.filter(usable("endpoint_reports"))
    version = trim_ws("os_version")
    rows = kept.select(
        "device_id",
        parse_iso_ts("timestamp").alias("event_timestamp"),
        "device_name",
        "device_type",
        trim_ws("os_name").alias("os_name"),
        version.alias("os_version"),
        upper_trim("compliance_state").alias("compliance_state"),
        parse_iso_ts("last_check_in").alias("last_check_in"),
        "assigned_user",
        "location",
        "encryption_enabled",
        "firewall_enabled",
        "antivirus_enabled",
        "antivirus_definition_date",
        "health_score",
        "management_agent",
        "enrollment_status",
        "patch_level",
        "jailbroken",
        "data_source",
        (~version.isin(*R.UNSUPPORTED_OS_VERSIONS)).alias("is_os_supported"),
        version.isin(*R.LATEST_OS_VERSIONS).alias("is_os_latest"),
        *keep,
    )
    return with_checkin_age(rows, as_of)


def with_checkin_age(devices: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Devices with the days since their last check-in, and the risk of it, as of a time."""
    days = F.datediff(as_of_date(as_of), F.to_date("last_check_in"))
    return devices.withColumn("days_since_checkin", days).withColumn("checkin_risk", checkin_risk(F.col("days_since_checkin")))


def conform_endpoints(reports: DataFrame, as_of=DEFAULT_AS_OF, processed_at: Column | None = None) -> DataFrame:
    """Silver device table: one current row per device_id (latest snapshot wins)."""
    rows = clean_endpoints(reports, as_of)
    latest = latest_per_key(rows, ["device_id"], [F.col("event_timestamp")])
    return latest.select(*ENDPOINT_COLUMNS, _stamp(processed_at))


DNS_COLUMNS = (
    "syslog_timestamp", "dns_server", "client_ip", "query_domain", "query_type", "response_code",
    "response_ms", "data_source", "is_failure", "is_suspicious", "server_health",
)


def suspicious_domain(domain: Column, words=R.SUSPICIOUS_DOMAIN_WORDS) -> Column:
    """True when the domain contains any word (case-sensitive substring)."""
    cond = F.lit(False)
    for w in words:
        cond = cond | domain.contains(w)
    return cond


def conform_dns_queries(
    parsed: DataFrame, words=R.SUSPICIOUS_DOMAIN_WORDS, processed_at: Column | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Parsed DNS queries flagged as failed or suspicious, with the server's speed label; ``keep`` passes extra columns."""
    kept = parsed.filter(usable("dns_queries"))
    return kept.select(
        *DNS_COLUMNS[:8],
        F.col("response_code").isin(*R.DNS_FAILURE_CODES).alias("is_failure"),
        suspicious_domain(F.col("query_domain"), words).alias("is_suspicious"),
        ladder(
            F.col("response_ms"),
            ((">", R.DNS_DEGRADED_ABOVE_MS, "DEGRADED"), (">", R.DNS_SLOW_ABOVE_MS, "SLOW")),
            "HEALTHY",
        ).alias("server_health"),
        _stamp(processed_at),
        *keep,
    )


TICKET_COLUMNS = (
    "case_number", "subject", "description", "priority", "status", "category", "opened_date",
    "closed_date", "opened_ts", "closed_ts", "assigned_team", "affected_devices", "affected_users",
    "root_cause", "sla_breached", "mttr_minutes", "is_recurring", "occurrence_count", "source_system",
    "data_source", "is_open", "sla_threshold_minutes",
)
TICKET_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def clean_tickets(tickets: DataFrame) -> DataFrame:
    """Normalised case rows with the date of their export file in ``_batch`` (no deduplication)."""
    kept = tickets.filter(usable("tickets"))
    priority = upper_trim("priority")
    status = upper_trim("status")
    return kept.select(
        "case_number",
        "subject",
        "description",
        priority.alias("priority"),
        status.alias("status"),
        upper_trim("category").alias("category"),
        "opened_date",
        "closed_date",
        parse_ts("opened_date", TICKET_TIME_FORMAT).alias("opened_ts"),
        parse_ts("closed_date", TICKET_TIME_FORMAT).alias("closed_ts"),
        "assigned_team",
        "affected_devices",
        "affected_users",
        "root_cause",
        "sla_breached",
        "mttr_minutes",
        "is_recurring",
        "occurrence_count",
        "source_system",
        "data_source",
        status.isin(*R.OPEN_TICKET_STATUSES).alias("is_open"),
        lookup(priority, {k: v for k, v in R.SLA_MINUTES.items()}, R.SLA_DEFAULT_MINUTES)
        .cast("int")
        .alias("sla_threshold_minutes"),
        batch_date_of("source_file").alias("_batch"),
    )


def ticket_order() -> list[Column]:
    """The latest export of a case wins; within one, a closed row."""
    return [F.col("_batch"), F.col("closed_ts").isNotNull()]


def conform_tickets(tickets: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Silver case table: one current row per case (latest export file, closed row first)."""
    return latest_per_key(clean_tickets(tickets), ["case_number"], ticket_order()).select(*TICKET_COLUMNS, _stamp(processed_at))


INFRA_ALERT_COLUMNS = (
    "alert_id", "event_timestamp", "device_name", "device_ip", "device_type", "alert_message",
    "severity", "component", "metric_name", "metric_value", "threshold_value", "acknowledged",
    "location", "assigned_team", "ticket_id", "data_source", "severity_rank", "is_above_threshold",
    "threshold_pct",
)


def severity_rank(severity: Column) -> Column:
    """1 for the worst severity; labels count in any case and with spaces around them."""
    ranks = {k: str(v) for k, v in R.SEVERITY_RANK.items()}
    return lookup(upper_trim(severity), ranks, str(R.SEVERITY_RANK_DEFAULT)).cast("int")


def clean_infra_alerts(alerts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Threshold alerts with severity rank, above-threshold flag and percent of threshold (no deduplication)."""
    kept = alerts.filter(usable("infra_alerts"))
    value = F.col("metric_value")
    threshold = F.col("threshold_value")
    return kept.select(
        "alert_id",
        parse_iso_ts("timestamp").alias("event_timestamp"),
        "device_name",
        "device_ip",
        "device_type",
        "alert_message",
        upper_trim("severity").alias("severity"),
        "component",
        "metric_name",
        "metric_value",
        "threshold_value",
        "acknowledged",
        "location",
        "assigned_team",
        "ticket_id",
        "data_source",
        severity_rank(F.col("severity")).alias("severity_rank"),
        (value >= threshold).alias("is_above_threshold"),
        F.when(threshold > 0, F.round(value / threshold * 100, 1)).otherwise(F.lit(0.0)).alias("threshold_pct"),
        *keep,
    )


def conform_infra_alerts(alerts: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Silver alert table: one row per alert_id (latest event time wins)."""
    latest = latest_per_key(clean_infra_alerts(alerts), ["alert_id"], [F.col("event_timestamp")])
    return latest.select(*INFRA_ALERT_COLUMNS, _stamp(processed_at))
