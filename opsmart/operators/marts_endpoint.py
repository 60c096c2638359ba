"""Gold marts of the endpoint family and the hourly/trend history tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsmart.config import DEFAULT_AS_OF
from opsmart.functions import rules as R
from opsmart.functions.columns import as_of_date, as_of_ts, count_true, exact_mean, ladder, lookup, round_to
from opsmart.operators.conform_endpoint import _stamp, loss_health, score_health

# Relative accuracy of the percentile sketch: rank error at most n / 10000.
PERCENTILE_ACCURACY = 10000


def pct_of_rows(flag: str) -> Column:
    return F.lit(100.0) * count_true(flag) / F.count(F.lit(1))


def degradation_pct(score: Column) -> Column:
    """How far below the healthy threshold a score is, in percent of it."""
    limit = R.SCORE_DEGRADED_BELOW
    return F.when(score < limit, F.round((F.lit(limit) - score) / F.lit(limit) * 100, 1)).otherwise(F.lit(0.0))


def app_health_from_sessions(
    sessions: DataFrame, as_of=DEFAULT_AS_OF, categories: Mapping[str, str] = R.APP_CATEGORIES
) -> DataFrame:
    """Per-application score, response percentiles, crash/error rates, users and health label."""
    g = sessions.groupBy("app_name").agg(
        round_to(exact_mean("experience_score"), 1).alias("experience_score"),
        round_to(exact_mean("response_time_ms"), 0).alias("avg_response_time_ms"),
        F.percentile_approx("response_time_ms", [0.95, 0.99], PERCENTILE_ACCURACY).alias("_p"),
        F.round(pct_of_rows("is_crash"), 2).alias("crash_rate"),
        F.round(pct_of_rows("has_error"), 2).alias("error_rate"),
        F.count(F.lit(1)).alias("total_session_count"),
    )
    # Users are counted apart: beside percentiles, a distinct count would build and shuffle one sketch per user.
    users = sessions.select(F.col("app_name").alias("_app"), "user_email").distinct().groupBy("_app").agg(
        F.count("user_email").alias("active_user_count"))
    g = g.join(users, F.col("app_name").eqNullSafe(F.col("_app")))
    score = F.col("experience_score")
    return g.select(
        "app_name",
        lookup(F.col("app_name"), dict(categories), R.DEFAULT_APP_CATEGORY).alias("app_category"),
        "experience_score",
        "avg_response_time_ms",
        F.round(F.col("_p")[0], 0).cast("double").alias("p95_response_time_ms"),
        F.round(F.col("_p")[1], 0).cast("double").alias("p99_response_time_ms"),
        "crash_rate",
        "error_rate",
        "active_user_count",
        "total_session_count",
        score_health(score).alias("health_status"),
        F.lit("STABLE").alias("trend"),
        F.when(score < R.SCORE_CRITICAL_BELOW, F.lit(R.CAUSE_SLOW_RESPONSE))
        .when(score < R.SCORE_DEGRADED_BELOW, F.lit(R.CAUSE_ERRORS))
        .alias("primary_cause"),
        degradation_pct(score).alias("degradation_pct"),
        as_of_date(as_of).alias("snapshot_date"),
        as_of_ts(as_of).alias("last_updated"),
    )


def _segment_aggs() -> list[Column]:
    return [
        exact_mean("packet_loss_pct").alias("_loss"),
        round_to(exact_mean("latency_ms"), 1).alias("avg_latency_ms"),
        F.round(F.percentile_approx("latency_ms", 0.95, PERCENTILE_ACCURACY), 1).alias("p95_latency_ms"),
        round_to(exact_mean("jitter_ms"), 2).alias("jitter_ms"),
        round_to(exact_mean("bandwidth_util_pct"), 1).alias("bandwidth_utilization"),
        F.count(F.lit(1)).alias("total_flows"),
        count_true("anomaly_flag").alias("anomaly_count"),
    ]


def _segment_select(hour: Column | None, as_of) -> list[Column]:
    loss = round_to(F.col("_loss"), 3)
    cols = [
        "segment_id",
        F.col("segment_id").alias("segment_name"),
        "segment_type",
        "location",
        loss.alias("packet_loss_rate"),
        "avg_latency_ms",
        "p95_latency_ms",
        "jitter_ms",
        "bandwidth_utilization",
        round_to(F.lit(100) - F.col("_loss"), 2).alias("availability_rate"),
        "total_flows",
        "anomaly_count",
        loss_health(loss).alias("health_status"),
    ]
    if hour is None:
        cols.append(as_of_ts(as_of).alias("snapshot_hour"))
    else:
        cols.insert(0, hour)
    cols.append(as_of_ts(as_of).alias("last_updated"))
    return cols


def segment_health_from_samples(samples: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per-segment loss, latency, jitter, utilisation, availability, counts and health label."""
    g = samples.groupBy("segment_id", "segment_type", "location").agg(*_segment_aggs())
    return g.select(*_segment_select(None, as_of))


def segment_health_hourly(samples: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The segment mart per event hour, one trend point per segment and hour."""
    hourly = samples.filter(F.col("event_timestamp").isNotNull()).withColumn(
        "snapshot_hour", F.date_trunc("hour", "event_timestamp")
    )
    g = hourly.groupBy("segment_id", "segment_type", "location", "snapshot_hour").agg(*_segment_aggs())
    return g.select(*_segment_select(F.col("snapshot_hour"), as_of))


def checkin_risk_label(days: Column) -> Column:
    """>30 days HIGH, >7 MEDIUM, else LOW."""
    return ladder(
        days,
        ((">", R.CHECKIN_HIGH_ABOVE_DAYS, "HIGH"), (">", R.CHECKIN_MEDIUM_ABOVE_DAYS, "MEDIUM")),
        "LOW",
    )


def confidence_score(loss: Column) -> Column:
    return ladder(loss, R.CONFIDENCE_STEPS, R.CONFIDENCE_DEFAULT)


def loss_severity(loss: Column) -> Column:
    return ladder(loss, ((">", 2.0, "CRITICAL"), (">", 1.0, "HIGH")), "MEDIUM")


def advice(cause: Column, table: Mapping[str, str] = R.ROOT_CAUSE_ADVICE) -> Column:
    return lookup(cause, dict(table), R.ROOT_CAUSE_ADVICE_DEFAULT)


ROOT_CAUSE_COLUMNS = (
    "segment_name", "segment_type", "location", "root_cause", "packet_loss_rate", "affected_flows",
    "avg_bw_util", "confidence_score", "recommendation", "severity", "analysis_timestamp",
)


def root_cause_from_anomalies(samples: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Anomalous samples per segment and cause with loss, flows, confidence, severity and advice."""
    anomalies = samples.filter(
        F.col("anomaly_flag") & F.col("root_cause").isNotNull() & (F.col("root_cause") != "NONE")
    )
    g = anomalies.groupBy("segment_id", "segment_type", "location", "root_cause").agg(
        round_to(exact_mean("packet_loss_pct"), 3).alias("packet_loss_rate"),
        F.count(F.lit(1)).alias("affected_flows"),
        round_to(exact_mean("bandwidth_util_pct"), 1).alias("avg_bw_util"),
    )
    loss = F.col("packet_loss_rate")
    return g.select(
        F.col("segment_id").alias("segment_name"),
        "segment_type",
        "location",
        "root_cause",
        "packet_loss_rate",
        "affected_flows",
        "avg_bw_util",
        confidence_score(loss).alias("confidence_score"),
        advice(F.col("root_cause")).alias("recommendation"),
        loss_severity(loss).alias("severity"),
        as_of_ts(as_of).alias("analysis_timestamp"),
    )


DEVICE_DESCRIPTION = (
    "device_id", "device_name", "device_type", "os_name", "os_version", "compliance_state",
    "health_score", "assigned_user", "location", "encryption_enabled", "firewall_enabled",
    "antivirus_enabled", "management_agent", "enrollment_status", "is_os_supported", "is_os_latest",
    "days_since_checkin", "checkin_risk",
)


def device_health_from_endpoints(devices: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per distinct device description with its latest check-in and highest patch level."""
    g = devices.groupBy(*DEVICE_DESCRIPTION).agg(
        F.max("last_check_in").alias("last_check_in"),
        F.max("patch_level").alias("patch_level"),
    )
    return g.select(
        *DEVICE_DESCRIPTION,
        "last_check_in",
        "patch_level",
        as_of_date(as_of).alias("snapshot_date"),
        as_of_ts(as_of).alias("last_updated"),
    )


def dns_health_from_queries(queries: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per-server query volume, failures, failure rate, response time and NXDOMAIN/timeout/suspicious counts."""
    g = queries.groupBy(F.col("dns_server").alias("server")).agg(
        F.count(F.lit(1)).alias("total_queries"),
        count_true("is_failure").alias("failed_queries"),
        round_to(exact_mean("response_ms"), 2).alias("avg_response_ms"),
        F.count_if(F.col("response_code") == "NXDOMAIN").alias("nxdomain_count"),
        F.count_if(F.col("response_code") == "TIMEOUT").alias("timeout_count"),
        count_true("is_suspicious").alias("suspicious_queries"),
    )
    return g.select(
        "server",
        "total_queries",
        "failed_queries",
        F.round(F.lit(100.0) * F.col("failed_queries") / F.col("total_queries"), 2).alias("failure_rate"),
        "avg_response_ms",
        "nxdomain_count",
        "timeout_count",
        "suspicious_queries",
        as_of_ts(as_of).alias("snapshot_hour"),
    )


SERVICE_DESK_SOURCE = "SERVICE_DESK"


def issues_from_tickets(cases: DataFrame, as_of=DEFAULT_AS_OF, processed_at: Column | None = None) -> DataFrame:
    """Top-issues mart: the current case table renamed to the issue shape."""
    return cases.select(
        F.col("case_number").alias("issue_id"),
        F.col("subject").alias("title"),
        "category",
        F.col("priority").alias("severity"),
        "status",
        F.lit(SERVICE_DESK_SOURCE).alias("source"),
        "affected_devices",
        "affected_users",
        F.col("opened_ts").alias("opened_at"),
        F.col("opened_ts").alias("last_updated_at"),
        F.col("closed_ts").alias("resolved_at"),
        "mttr_minutes",
        "assigned_team",
        "root_cause",
        "is_recurring",
        "occurrence_count",
        "sla_breached",
        as_of_date(as_of).alias("snapshot_date"),
        _stamp(processed_at),
    )


def update_urgency_from_flags(supported: Column, latest: Column) -> Column:
    return F.when(~supported, "CRITICAL").when(~latest, "HIGH").otherwise("LOW")


SPRAWL_COLUMNS = (
    "software_name", "version", "software_type", "device_count", "version_count", "is_latest",
    "is_supported", "has_vulnerabilities", "update_urgency", "snapshot_date",
)


def version_sprawl_from_endpoints(devices: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Devices per OS version with versions per OS, support flags and update urgency."""
    g = devices.groupBy(
        F.col("os_name").alias("software_name"),
        F.col("os_version").alias("version"),
        F.col("is_os_supported").alias("is_supported"),
        F.col("is_os_latest").alias("is_latest"),
    ).agg(F.count(F.lit(1)).alias("device_count"))
    # The aggregate holds one row per OS version, so this window runs over a small table.
    per_product = Window.partitionBy("software_name")
    return g.select(
        "software_name",
        "version",
        F.lit("OS").alias("software_type"),
        "device_count",
        F.count("version").over(per_product).alias("version_count"),
        "is_latest",
        "is_supported",
        (~F.col("is_supported")).alias("has_vulnerabilities"),
        update_urgency_from_flags(F.col("is_supported"), F.col("is_latest")).alias("update_urgency"),
        as_of_date(as_of).alias("snapshot_date"),
    )


def app_health_hourly(sessions: DataFrame) -> DataFrame:
    """Per application and event hour: score, response time and error count."""
    hourly = sessions.filter(F.col("event_timestamp").isNotNull())
    return hourly.groupBy("app_name", F.date_trunc("hour", "event_timestamp").alias("timestamp")).agg(
        round_to(exact_mean("experience_score"), 1).alias("experience_score"),
        round_to(exact_mean("response_time_ms"), 0).alias("avg_response_time_ms"),
        count_true("has_error").alias("error_count"),
    )


def window_start(as_of, days: int) -> Column:
    """Midnight UTC of date(as_of) minus ``days`` days."""
    return F.date_sub(as_of_date(as_of), days).cast("timestamp")


def recurrence_trend(count: Column) -> Column:
    return ladder(count, ((">", 50, "INCREASING"), (">", 20, "STABLE")), "DECREASING")


def issue_trends(issues: DataFrame, as_of=DEFAULT_AS_OF, window_days: int = 30) -> DataFrame:
    """Recurring issues of the window counted per category, with a volume label."""
    recent = issues.filter(F.col("is_recurring") & (F.col("opened_at") >= window_start(as_of, window_days)))
    g = recent.groupBy("category").agg(F.count(F.lit(1)).alias("occurrence_count"))
    return g.select(
        F.col("category").alias("pattern"),
        "occurrence_count",
        F.col("category").alias("affected_component"),
        recurrence_trend(F.col("occurrence_count")).alias("trend"),
        as_of_date(as_of).alias("analysis_date"),
    )


STATUS_COLUMNS = (
    "source_name", "source_type", "status", "records_last_batch", "total_records_today",
    "data_quality_score", "latency_ms", "bronze_table", "silver_table", "error_message",
    "last_ingestion_at", "next_scheduled_at", "snapshot_date",
)
MISSING_FEED_PREFIX = "Ingestion failed: "


def latest_batch_count(bronze: DataFrame) -> DataFrame:
    """(one row) rows of the latest _batch_date of a bronze table."""
    per_batch = bronze.groupBy("_batch_date").agg(F.count(F.lit(1)).alias("n"))
    return per_batch.agg(F.max_by("n", "_batch_date").alias("records"))


def ingestion_status(
    spark: SparkSession,
    bronze: Mapping[str, DataFrame | None],
    catalog=R.ENDPOINT_CATALOG,
    as_of=DEFAULT_AS_OF,
    special: Mapping[str, tuple[float, int, str]] | None = None,
    errors: Mapping[str, str] | None = None,
) -> DataFrame:
    """Per-feed status: ACTIVE with the latest batch's row count, or FAILED when bronze is missing.

    ``bronze`` maps feed table names to their bronze DataFrames (None when absent);
    ``special`` overrides (quality, latency, warning) for named feeds.
    """
    special = dict(special or {})
    errors = dict(errors or {})
    parts = []
    for source_name, source_type, feed in catalog:
        df = bronze.get(feed)
        info = F.lit(source_name).alias("source_name"), F.lit(source_type).alias("source_type")
        tables = (
            F.lit(f"bronze.{feed}").alias("bronze_table"),
            F.lit(f"silver.{feed}").alias("silver_table"),
        )
        if df is not None:
            quality, latency, warning = special.get(source_name, (R.STATUS_QUALITY, R.STATUS_LATENCY_MS, None))
            part = latest_batch_count(df).select(
                *info,
                F.lit("ACTIVE").alias("status"),
                F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records_last_batch"),
                F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("total_records_today"),
                F.lit(float(quality)).alias("data_quality_score"),
                F.lit(int(latency)).cast("bigint").alias("latency_ms"),
                *tables,
                F.lit(warning).cast("string").alias("error_message"),
            )
        else:
            cause = errors.get(feed, f"bronze table {feed} not found")
            part = spark.range(1).select(
                *info,
                F.lit("FAILED").alias("status"),
                F.lit(0).cast("bigint").alias("records_last_batch"),
                F.lit(0).cast("bigint").alias("total_records_today"),
                F.lit(0.0).alias("data_quality_score"),
                F.lit(0).cast("bigint").alias("latency_ms"),
                *tables,
                F.lit(MISSING_FEED_PREFIX + cause[:80]).alias("error_message"),
            )
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        *STATUS_COLUMNS[:10],
        as_of_ts(as_of).alias("last_ingestion_at"),
        as_of_ts(as_of).alias("next_scheduled_at"),
        as_of_date(as_of).alias("snapshot_date"),
    )


def endpoint_ingestion_status(spark: SparkSession, bronze: Mapping[str, DataFrame | None], as_of=DEFAULT_AS_OF) -> DataFrame:
    """Status of the endpoint feeds; the DNS feed carries its configured quality, latency and warning."""
    special = {"DNS_LOG": (R.DNS_STATUS_QUALITY, R.DNS_STATUS_LATENCY_MS, R.DNS_STATUS_WARNING)}
    return ingestion_status(spark, bronze, R.ENDPOINT_CATALOG, as_of, special)


def network_ingestion_status(spark: SparkSession, bronze: Mapping[str, DataFrame | None], as_of=DEFAULT_AS_OF) -> DataFrame:
    """Status of the network feeds with uniform configured figures."""
    return ingestion_status(spark, bronze, R.NETWORK_CATALOG, as_of)
