"""Dashboard KPI queries over the gold marts: headline figures, top-k lists, pages and trends.

Every ordered result ends with the mart key as a tie-break so that limits
and pages are deterministic. Marts are small, so these plans are cheap; the
top-k forms compile to a per-partition top-k plus one final merge.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsmart.config import DEFAULT_AS_OF, as_of_value
from opsmart.functions.columns import as_of_date, as_of_ts, count_true, exact_mean, ladder, round_to
from opsmart.operators.marts_endpoint import recurrence_trend, window_start


def _today(df: DataFrame, as_of, column: str = "snapshot_date") -> DataFrame:
    return df.filter(F.col(column) == as_of_date(as_of))


def _since(df: DataFrame, column: str, as_of, lookback: _dt.timedelta) -> DataFrame:
    start = as_of_value(as_of) - lookback
    return df.filter(F.col(column) >= as_of_ts(start))


def _limit(df: DataFrame, k: int | None) -> DataFrame:
    return df if k is None else df.limit(k)


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_first()


def _desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def _state_counts(column: str, states: tuple[str, ...]) -> list[Column]:
    return [F.count_if(F.col(column) == s).alias(s.lower()) for s in states]


# Applications --------------------------------------------------------------

def app_kpis(apps: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Today's number of apps, apps per health state, average score and response time, total users."""
    return _today(apps, as_of).agg(
        F.count_distinct("app_name").alias("total_apps"),
        *_state_counts("health_status", ("HEALTHY", "DEGRADED", "CRITICAL")),
        round_to(exact_mean("experience_score"), 1).alias("avg_score"),
        round_to(exact_mean("avg_response_time_ms"), 0).alias("avg_response_ms"),
        F.coalesce(F.sum("active_user_count"), F.lit(0)).cast("bigint").alias("total_users"),
    )


def degraded_apps(apps: DataFrame, as_of=DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """The k most degraded applications today, lowest score first."""
    rows = _today(apps, as_of).filter(F.col("health_status").isin("DEGRADED", "CRITICAL"))
    return _limit(rows.orderBy(_asc("experience_score"), _asc("app_name")), k).select(
        "app_name",
        F.col("health_status").alias("severity"),
        "experience_score",
        "degradation_pct",
        "primary_cause",
        F.col("active_user_count").alias("affected_users"),
    )


APP_LIST_COLUMNS = (
    "app_name", "app_category", "experience_score", "avg_response_time_ms", "p95_response_time_ms",
    "p99_response_time_ms", "crash_rate", "error_rate", "active_user_count", "total_session_count",
    "health_status", "trend", "last_updated",
)


def app_list(apps: DataFrame, as_of=DEFAULT_AS_OF, limit: int | None = 100) -> DataFrame:
    """Today's applications, worst score first."""
    rows = _today(apps, as_of).orderBy(_asc("experience_score"), _asc("app_name"), _asc("app_category"))
    return _limit(rows, limit).select(*APP_LIST_COLUMNS)


def app_trend(hourly: DataFrame, app_name: str = "Mission Portal", hours: int = 24, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One application's hourly score, response time and error count over the last ``hours`` hours."""
    rows = _since(hourly.filter(F.col("app_name") == F.lit(app_name)), "timestamp", as_of, _dt.timedelta(hours=hours))
    return rows.orderBy("timestamp").select(
        "app_name",
        "timestamp",
        "experience_score",
        F.col("avg_response_time_ms").alias("response_time_ms"),
        "error_count",
    )


# Devices -------------------------------------------------------------------

def device_kpis(devices: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Today's totals per compliance state, average health, stale check-ins, encryption and compliance rate."""
    g = _today(devices, as_of).agg(
        F.count(F.lit(1)).alias("total_devices"),
        *_state_counts("compliance_state", ("COMPLIANT", "NON_COMPLIANT", "UNKNOWN")),
        round_to(exact_mean("health_score"), 1).alias("avg_health"),
        F.count_if(F.col("days_since_checkin") > 7).alias("not_checked_in"),
        count_true("encryption_enabled").alias("encrypted"),
    )
    rate = F.try_divide(F.lit(100.0) * F.col("compliant"), F.col("total_devices"))
    return g.select(
        "total_devices",
        "compliant",
        "non_compliant",
        "unknown",
        "avg_health",
        "not_checked_in",
        "encrypted",
        F.coalesce(F.round(rate, 1), F.lit(0.0)).alias("compliance_rate"),
    )


def compliance_by_type(devices: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Today's compliance per device type, largest type first."""
    g = _today(devices, as_of).groupBy("device_type").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("compliance_state") == "COMPLIANT").alias("compliant"),
        F.count_if(F.col("compliance_state") == "NON_COMPLIANT").alias("non_compliant"),
    )
    return g.select(
        "device_type",
        "total",
        "compliant",
        "non_compliant",
        F.round(F.lit(100.0) * F.col("compliant") / F.col("total"), 1).alias("compliance_rate"),
    ).orderBy(_desc("total"), _asc("device_type"))


def os_distribution(devices: DataFrame, as_of=DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    """Today's k most common OS versions with device counts and support flags."""
    g = _today(devices, as_of).groupBy("os_name", "os_version", "is_os_supported", "is_os_latest").agg(
        F.count(F.lit(1)).alias("device_count")
    )
    ordered = g.orderBy(
        _desc("device_count"), _asc("os_name"), _asc("os_version"), _asc("is_os_supported"), _asc("is_os_latest")
    )
    return _limit(ordered, k).select(
        "os_name",
        "os_version",
        "device_count",
        F.col("is_os_supported").alias("is_supported"),
        F.col("is_os_latest").alias("is_latest"),
    )


DEVICE_PAGE_COLUMNS = (
    "device_id", "device_name", "device_type", "os_name", "os_version", "compliance_state", "health_score",
    "enrollment_status", "last_check_in", "assigned_user", "location", "encryption_enabled",
    "firewall_enabled", "antivirus_enabled", "management_agent",
)


def device_page(
    devices: DataFrame, as_of=DEFAULT_AS_OF, compliance: str | None = None, page: int = 0, size: int = 50
) -> DataFrame:
    """One page of today's devices, least healthy first, optionally of one compliance state."""
    rows = _today(devices, as_of)
    if compliance is not None:
        rows = rows.filter(F.col("compliance_state") == F.lit(compliance))
    tie_break = [c for c in ("os_version", "node_type", "ip_address") if c in rows.columns]
    ordered = rows.orderBy(_asc("health_score"), _asc("device_id"), *[_asc(c) for c in tie_break])
    return ordered.offset(page * size).limit(size).select(*DEVICE_PAGE_COLUMNS)


def stale_noncompliant_devices(devices: DataFrame, k: int = 10) -> DataFrame:
    """The k non-compliant devices that have gone longest without checking in."""
    rows = devices.filter(F.col("compliance_state") == "NON_COMPLIANT")
    return _limit(rows.orderBy(_desc("days_since_checkin"), _asc("device_id")), k).select(
        "device_id", "device_name", "os_name", "os_version", "compliance_state", "days_since_checkin",
        "assigned_user", "location",
    )


# Network -------------------------------------------------------------------

LOOKBACK = _dt.timedelta(days=30)


def network_kpis(segments: DataFrame, as_of=DEFAULT_AS_OF, lookback: _dt.timedelta = LOOKBACK) -> DataFrame:
    """Segments, rows per health state, average loss/latency/availability and anomalies over the look-back."""
    return _since(segments, "snapshot_hour", as_of, lookback).agg(
        F.count_distinct("segment_id").alias("total_segments"),
        *_state_counts("health_status", ("HEALTHY", "DEGRADED", "CRITICAL")),
        round_to(exact_mean("packet_loss_rate"), 3).alias("avg_packet_loss"),
        round_to(exact_mean("avg_latency_ms"), 1).alias("avg_latency"),
        round_to(exact_mean("availability_rate"), 2).alias("avg_availability"),
        F.coalesce(F.sum("anomaly_count"), F.lit(0)).cast("bigint").alias("total_anomalies"),
    )


def top_root_causes(
    causes: DataFrame, as_of=DEFAULT_AS_OF, lookback: _dt.timedelta = LOOKBACK, k: int = 10, min_loss: float = 0.1
) -> DataFrame:
    """The k worst root causes of the look-back by loss, then confidence."""
    rows = _since(causes, "analysis_timestamp", as_of, lookback).filter(F.col("packet_loss_rate") > min_loss)
    ordered = rows.orderBy(
        _desc("packet_loss_rate"), _desc("confidence_score"), _asc("segment_name"), _asc("segment_type"),
        _asc("location"), _asc("root_cause"),
    )
    return _limit(ordered, k).select(
        "segment_name",
        "root_cause",
        "packet_loss_rate",
        F.col("confidence_score").alias("confidence"),
        "affected_flows",
        "recommendation",
        "severity",
    )


def network_trend(hourly: DataFrame, as_of=DEFAULT_AS_OF, lookback: _dt.timedelta = LOOKBACK) -> DataFrame:
    """Average loss, latency and utilisation per time-of-day label (HH:mm) over the look-back."""
    rows = _since(hourly, "snapshot_hour", as_of, lookback)
    g = rows.groupBy(F.date_format("snapshot_hour", "HH:mm").alias("timestamp")).agg(
        round_to(exact_mean("packet_loss_rate"), 3).alias("packet_loss_rate"),
        round_to(exact_mean("avg_latency_ms"), 1).alias("avg_latency_ms"),
        round_to(exact_mean("bandwidth_utilization"), 1).alias("bandwidth_utilization"),
    )
    return g.orderBy("timestamp")


SEGMENT_LIST_COLUMNS = (
    "segment_id", "segment_name", "segment_type", "location", "packet_loss_rate", "avg_latency_ms",
    "p95_latency_ms", "jitter_ms", "bandwidth_utilization", "availability_rate", "total_flows",
    "anomaly_count", "health_status", "last_updated",
)


def segment_list(
    segments: DataFrame,
    as_of=DEFAULT_AS_OF,
    lookback: _dt.timedelta = LOOKBACK,
    segment_type: str | None = None,
    limit: int | None = 200,
) -> DataFrame:
    """Segments of the look-back, optionally of one type, worst loss first."""
    rows = _since(segments, "snapshot_hour", as_of, lookback)
    if segment_type is not None:
        rows = rows.filter(F.col("segment_type") == F.lit(segment_type))
    ordered = rows.orderBy(_desc("packet_loss_rate"), _asc("segment_id"), _asc("segment_type"), _asc("location"))
    return _limit(ordered, limit).select(*SEGMENT_LIST_COLUMNS)


def dns_server_list(dns: DataFrame, as_of=DEFAULT_AS_OF, lookback: _dt.timedelta = LOOKBACK) -> DataFrame:
    """DNS servers of the look-back by failure rate."""
    rows = _since(dns, "snapshot_hour", as_of, lookback)
    return rows.orderBy(_desc("failure_rate"), _asc("server")).select(
        "server", "total_queries", "failed_queries", "failure_rate", "avg_response_ms", "nxdomain_count",
        "timeout_count",
    )


def slowest_dns_servers(dns: DataFrame) -> DataFrame:
    """All DNS servers by average response time, slowest first."""
    return dns.orderBy(_desc("avg_response_ms"), _asc("server")).select(
        "server", "total_queries", "failed_queries", "failure_rate", "avg_response_ms", "nxdomain_count"
    )


# Issues --------------------------------------------------------------------

def _recent_issues(issues: DataFrame, as_of, window_days: int) -> DataFrame:
    return issues.filter(F.col("opened_at") >= window_start(as_of, window_days))


def _is_open() -> Column:
    return F.col("status") != "RESOLVED"


def _resolved() -> Column:
    return F.col("status") == "RESOLVED"


def issue_kpis(issues: DataFrame, as_of=DEFAULT_AS_OF, window_days: int = 30) -> DataFrame:
    """Open issues per priority, total open, resolved today, mean time to resolve and SLA breach rate."""
    rows = _recent_issues(issues, as_of, window_days)
    open_ = _is_open()
    return rows.agg(
        *[F.count_if(open_ & (F.col("severity") == p)).alias(f"{p.lower()}_open") for p in ("P1", "P2", "P3", "P4")],
        F.count_if(open_).alias("total_open"),
        F.count_if(_resolved() & (F.to_date("resolved_at") == as_of_date(as_of))).alias("resolved_today"),
        round_to(exact_mean(F.when(_resolved(), F.col("mttr_minutes"))) / 60, 1).alias("avg_mttr_hours"),
        F.round(F.try_divide(F.lit(100.0) * count_true("sla_breached"), F.count(F.lit(1))), 1).alias(
            "sla_breach_rate"
        ),
    )


def issues_by_category(issues: DataFrame, as_of=DEFAULT_AS_OF, window_days: int = 30) -> DataFrame:
    """Per category: open and resolved issues and mean hours to resolve, most open first."""
    g = _recent_issues(issues, as_of, window_days).groupBy("category").agg(
        F.count_if(_is_open()).alias("open_count"),
        F.count_if(_resolved()).alias("resolved_count"),
        round_to(exact_mean(F.when(_resolved(), F.col("mttr_minutes"))) / 60, 1).alias("avg_mttr"),
    )
    return g.orderBy(_desc("open_count"), _asc("category"))


def trending_issues(issues: DataFrame, as_of=DEFAULT_AS_OF, window_days: int = 30, k: int = 5) -> DataFrame:
    """The k categories with most recurring issues in the window, with a volume label."""
    rows = _recent_issues(issues, as_of, window_days).filter(F.col("is_recurring"))
    g = rows.groupBy("category").agg(F.count(F.lit(1)).alias("occurrences"))
    out = g.select(
        F.col("category").alias("pattern"),
        "occurrences",
        F.col("category").alias("affected_component"),
        recurrence_trend(F.col("occurrences")).alias("trend"),
    )
    return _limit(out.orderBy(_desc("occurrences"), _asc("pattern")), k)


def top_issue_patterns(trends: DataFrame, as_of=DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """Today's k most frequent patterns of the stored trend table."""
    rows = _today(trends, as_of, "analysis_date")
    return _limit(rows.orderBy(_desc("occurrence_count"), _asc("pattern")), k).select(
        "pattern", "occurrence_count", "affected_component", "trend", "analysis_date"
    )


CRITICAL_ISSUE_COLUMNS = (
    "issue_id", "title", "category", "severity", "status", "source", "affected_devices", "affected_users",
    "opened_at", "last_updated_at", "resolved_at", "mttr_minutes", "assigned_team", "root_cause",
    "is_recurring", "occurrence_count",
)


def critical_open_issues(issues: DataFrame, k: int | None = 10) -> DataFrame:
    """The k oldest unresolved P1 and P2 issues, P1 first, over all time."""
    rows = issues.filter(F.col("severity").isin("P1", "P2") & _is_open())
    ordered = rows.orderBy(_asc("severity"), _asc("opened_at"), _asc("issue_id"))
    return _limit(ordered, k).select(*CRITICAL_ISSUE_COLUMNS)


# Version sprawl ------------------------------------------------------------

def sprawl_kpis(sprawl: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Products, products with more than three versions, average versions, latest and unsupported devices."""
    return _today(sprawl, as_of).agg(
        F.count_distinct("software_name").alias("total_products"),
        F.count_distinct(F.when(F.col("version_count") > 3, F.col("software_name"))).alias("with_sprawl"),
        round_to(exact_mean("version_count"), 1).alias("avg_versions"),
        F.coalesce(
            F.sum(F.when(F.col("is_latest") & (F.col("software_type") == "OS"), F.col("device_count"))), F.lit(0)
        ).cast("bigint").alias("on_latest_os"),
        F.coalesce(F.sum(F.when(~F.col("is_supported"), F.col("device_count"))), F.lit(0))
        .cast("bigint")
        .alias("unsupported_os"),
        F.count_distinct(F.when(F.col("has_vulnerabilities"), F.col("software_name"))).alias("apps_with_cves"),
    )


def worst_sprawl(sprawl: DataFrame, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The k products with most versions today, with devices, latest version and share on it."""
    g = _today(sprawl, as_of).groupBy("software_name", "version_count").agg(
        F.sum("device_count").alias("device_count"),
        F.max(F.when(F.col("is_latest"), F.col("version"))).alias("latest_version"),
        F.sum(F.when(F.col("is_latest"), F.col("device_count")).otherwise(F.lit(0))).alias("_on_latest"),
    )
    out = g.select(
        "software_name",
        "version_count",
        F.col("device_count").cast("bigint").alias("device_count"),
        "latest_version",
        F.round(F.try_divide(F.lit(100.0) * F.col("_on_latest"), F.col("device_count")), 1).alias("pct_on_latest"),
    )
    return _limit(out.orderBy(_desc("version_count"), _asc("software_name")), k)


def os_version_share(sprawl: DataFrame, as_of=DEFAULT_AS_OF, k: int = 15) -> DataFrame:
    """Today's k largest OS versions with their share of all devices on any OS.

    The total is a one-row aggregate cross-joined back, rather than an
    unpartitioned window over the rows.
    """
    rows = _today(sprawl, as_of).filter(F.col("software_type") == "OS")
    total = rows.agg(F.sum("device_count").alias("_total"))
    with_total = rows.crossJoin(F.broadcast(total))
    ordered = with_total.orderBy(_desc("device_count"), _asc("software_name"), _asc("version"), _asc("is_supported"))
    return _limit(ordered, k).select(
        F.col("software_name").alias("name"),
        "version",
        F.col("device_count").alias("count"),
        F.round(F.lit(100.0) * F.col("device_count") / F.col("_total"), 1).alias("percentage"),
        "is_supported",
    )


def versions_by_footprint(sprawl: DataFrame) -> DataFrame:
    """All product versions by device count, with support flag and update urgency."""
    ordered = sprawl.orderBy(_desc("device_count"), _asc("software_name"), _asc("version"), _asc("is_supported"))
    return ordered.select("software_name", "version", "device_count", "is_supported", "update_urgency")


# Feeds and the landing page ------------------------------------------------

STATUS_LIST_COLUMNS = (
    "source_name", "source_type", "status", "last_ingestion_at", "next_scheduled_at", "records_last_batch",
    "total_records_today", "data_quality_score", "latency_ms", "bronze_table", "silver_table", "error_message",
)


def source_status_list(status: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Today's feed statuses in name order."""
    return _today(status, as_of).orderBy(_asc("source_name")).select(*STATUS_LIST_COLUMNS)


def _badge(critical: Column, degraded: Column) -> Column:
    return F.when(critical > 0, "CRITICAL").when(degraded > 0, "DEGRADED").otherwise("HEALTHY")


def domain_status(
    app: DataFrame, network: DataFrame, device: DataFrame, issue: DataFrame, sprawl: DataFrame
) -> DataFrame:
    """One badge per dashboard domain from the single-row headline figures."""
    a = app.select(_badge(F.col("critical"), F.col("degraded")).alias("app_status"))
    n = network.select(_badge(F.col("critical"), F.col("degraded")).alias("network_status"))
    d = device.select(
        ladder(F.col("compliance_rate"), (("<", 70.0, "CRITICAL"), ("<", 90.0, "DEGRADED")), "HEALTHY").alias(
            "device_status"
        )
    )
    i = issue.select(F.when(F.col("p1_open") > 0, "P1 OPEN").otherwise("NORMAL").alias("issue_status"))
    s = sprawl.select(F.when(F.col("with_sprawl") > 5, "SPRAWL").otherwise("CONTROLLED").alias("sprawl_status"))
    return a.crossJoin(n).crossJoin(d).crossJoin(i).crossJoin(s)


def _as_list(df: DataFrame, name: str, order: list[Column]) -> DataFrame:
    """Fold a small, already bounded result (a top-k or a fixed catalog) into one ordered array."""
    ranked = df.select(
        F.row_number().over(Window.orderBy(*order)).alias("_rank"),
        F.struct(*[F.col(c) for c in df.columns]).alias("_row"),
    )
    return ranked.agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_rank", "_row"))), lambda x: x["_row"]).alias(name)
    )


def platform_summary(
    app_kpi: DataFrame,
    top_degraded: DataFrame,
    network_kpi: DataFrame,
    top_causes: DataFrame,
    device_kpi: DataFrame,
    by_type: DataFrame,
    issue_kpi: DataFrame,
    critical: DataFrame,
    sprawl_kpi: DataFrame,
    worst: DataFrame,
    statuses: DataFrame,
    as_of=DEFAULT_AS_OF,
    *,
    trend: DataFrame,
    os_distribution: DataFrame,
    by_category: DataFrame,
    trending: DataFrame,
    os_share: DataFrame,
) -> DataFrame:
    """One record: the five KPI documents (headline figures plus their bounded top-k lists),
    the feed statuses and the as-of time."""

    def doc(kpi: DataFrame, name: str, lists: list[tuple[DataFrame, str, list[Column]]]) -> DataFrame:
        parts = kpi.select(F.struct(*kpi.columns).alias("kpis"))
        fields = [F.col("kpis")]
        for df, list_name, order in lists:
            parts = parts.crossJoin(_as_list(df, list_name, order))
            fields.append(F.col(list_name))
        return parts.select(F.struct(*fields).alias(name))

    docs = [
        doc(app_kpi, "applications", [(top_degraded, "most_degraded", [_asc("experience_score"), _asc("app_name")])]),
        doc(
            network_kpi,
            "network",
            [(top_causes, "top_root_causes", [_desc("packet_loss_rate"), _desc("confidence"), _asc("segment_name"), _asc("root_cause")]),
             (trend, "trend", [_asc("timestamp")])],
        ),
        doc(device_kpi, "devices", [
            (by_type, "compliance_by_type", [_desc("total"), _asc("device_type")]),
            (os_distribution, "os_distribution", [
                _desc("device_count"), _asc("os_name"), _asc("os_version"), _asc("is_supported"), _asc("is_latest")])]),
        doc(
            issue_kpi,
            "issues",
            [(critical, "critical_open", [_asc("severity"), _asc("opened_at"), _asc("issue_id")]),
             (by_category, "by_category", [_desc("open_count"), _asc("category")]),
             (trending, "trending", [_desc("occurrences"), _asc("pattern")])],
        ),
        doc(sprawl_kpi, "version_sprawl", [
            (worst, "worst_sprawl", [_desc("version_count"), _asc("software_name")]),
            (os_share, "os_version_share", [_desc("count"), _asc("name"), _asc("version"), _asc("is_supported")])]),
    ]
    out = docs[0]
    for d in docs[1:]:
        out = out.crossJoin(d)
    out = out.crossJoin(_as_list(statuses, "data_sources", [_asc("source_name")]))
    return out.select("*", as_of_ts(as_of).alias("as_of"))
