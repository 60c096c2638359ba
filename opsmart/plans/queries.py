"""Per-query entry points: each takes (spark, data_dir) and returns a lazy DataFrame.

``data_dir`` holds one parquet table per feed (``<feed>.parquet``). Each entry
reads the feeds it needs with their declared schemas and composes the
conform, mart and KPI operators; nothing is written, so these are the
read-only form of what the refresh jobs in ``opsmart.plans.refresh`` store.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from opsmart.config import ALL_FEEDS, DEFAULT_AS_OF
from opsmart.operators import conform_endpoint as CE
from opsmart.operators import conform_network as CN
from opsmart.operators import correlate as C
from opsmart.operators import feed_quality as FQ
from opsmart.operators import history as H
from opsmart.operators import kpis as K
from opsmart.operators import marts_endpoint as ME
from opsmart.operators import workforce as W
from opsmart.plans import refresh as RF
from opsmart.plans.workforce_job import EMPLOYEES, apply_employee_changes, payroll_overview
from opsmart.session import apply_settings, scratch_root
from opsmart.sources.tables import GOLD, SILVER, TableStore
from opsmart.sources.feeds import ingest, parse_dns_log, read_parquet_feed
from opsmart.sources.schemas import employee_schema, request_schema


def query(fn):
    """Mark an entry point: it runs with the session settings the operators assume (UTC and so on)."""

    @functools.wraps(fn)
    def run(spark: SparkSession, data_dir: str, *args, **kwargs) -> DataFrame:
        apply_settings(spark)
        return fn(spark, data_dir, *args, **kwargs)

    return run


def feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet_feed(spark, f"{data_dir.rstrip('/')}/{name}.parquet", name)


# Bronze ----------------------------------------------------------------------

@query
def ingest_app_sessions(spark, data_dir):
    return ingest(feed(spark, data_dir, "app_sessions"))


@query
def ingest_segment_samples(spark, data_dir):
    return ingest(feed(spark, data_dir, "segment_samples"))


@query
def ingest_endpoint_reports(spark, data_dir):
    return ingest(feed(spark, data_dir, "endpoint_reports"))


@query
def ingest_tickets(spark, data_dir):
    return ingest(feed(spark, data_dir, "tickets"))


@query
def ingest_alarms(spark, data_dir):
    return ingest(feed(spark, data_dir, "alarms"))


@query
def ingest_device_polls(spark, data_dir):
    return ingest(feed(spark, data_dir, "device_polls"))


@query
def ingest_app_transactions(spark, data_dir):
    return ingest(feed(spark, data_dir, "app_transactions"))


@query
def ingest_throughput_samples(spark, data_dir):
    return ingest(feed(spark, data_dir, "throughput_samples"))


@query
def ingest_inventory_records(spark, data_dir):
    return ingest(feed(spark, data_dir, "inventory_records"))


@query
def ingest_infra_alerts(spark, data_dir):
    return ingest(feed(spark, data_dir, "infra_alerts"))


@query
def parse_dns_log_lines(spark, data_dir):
    return parse_dns_log(feed(spark, data_dir, "dns_log_lines"))


# Silver ----------------------------------------------------------------------

@query
def conform_app_sessions(spark, data_dir):
    return CE.conform_app_sessions(feed(spark, data_dir, "app_sessions"))


@query
def conform_segment_samples(spark, data_dir):
    return CE.conform_segment_samples(feed(spark, data_dir, "segment_samples"))


@query
def conform_endpoints(spark, data_dir, as_of=DEFAULT_AS_OF):
    return CE.conform_endpoints(feed(spark, data_dir, "endpoint_reports"), as_of)


@query
def conform_dns_queries(spark, data_dir):
    return CE.conform_dns_queries(parse_dns_log_lines(spark, data_dir))


@query
def conform_tickets(spark, data_dir):
    return CE.conform_tickets(feed(spark, data_dir, "tickets"))


@query
def conform_alarms(spark, data_dir):
    return CN.conform_alarms(feed(spark, data_dir, "alarms"))


@query
def conform_device_polls(spark, data_dir):
    return CN.conform_device_polls(feed(spark, data_dir, "device_polls"))


@query
def conform_app_transactions(spark, data_dir):
    return CN.conform_app_transactions(feed(spark, data_dir, "app_transactions"))


@query
def conform_throughput(spark, data_dir):
    return CN.conform_throughput(feed(spark, data_dir, "throughput_samples"))


@query
def conform_inventory(spark, data_dir, as_of=DEFAULT_AS_OF):
    return CN.conform_inventory(feed(spark, data_dir, "inventory_records"), as_of)


@query
def conform_flows(spark, data_dir):
    return CN.conform_flows(feed(spark, data_dir, "flows"))


@query
def conform_infra_alerts(spark, data_dir):
    return CE.conform_infra_alerts(feed(spark, data_dir, "infra_alerts"))


# Gold: endpoint family ---------------------------------------------------------

# Session columns the session marts read; the deduplication carries only these.
APP_HEALTH_INPUT = ("app_name", "response_time_ms", "experience_score", "is_crash", "has_error", "user_email")


@query
def app_health_from_sessions(spark, data_dir, as_of=DEFAULT_AS_OF):
    sessions = CE.conform_app_sessions(feed(spark, data_dir, "app_sessions"), columns=APP_HEALTH_INPUT)
    return ME.app_health_from_sessions(sessions, as_of)


@query
def segment_health_from_samples(spark, data_dir, as_of=DEFAULT_AS_OF):
    return ME.segment_health_from_samples(conform_segment_samples(spark, data_dir), as_of)


@query
def segment_health_hourly(spark, data_dir, as_of=DEFAULT_AS_OF):
    return ME.segment_health_hourly(conform_segment_samples(spark, data_dir), as_of)


@query
def root_cause_from_anomalies(spark, data_dir, as_of=DEFAULT_AS_OF):
    return ME.root_cause_from_anomalies(conform_segment_samples(spark, data_dir), as_of)


@query
def device_health_from_endpoints(spark, data_dir, as_of=DEFAULT_AS_OF):
    return ME.device_health_from_endpoints(conform_endpoints(spark, data_dir, as_of), as_of)


@query
def dns_health_from_queries(spark, data_dir, as_of=DEFAULT_AS_OF):
    return ME.dns_health_from_queries(conform_dns_queries(spark, data_dir), as_of)


@query
def issues_from_tickets(spark, data_dir, as_of=DEFAULT_AS_OF):
    return ME.issues_from_tickets(conform_tickets(spark, data_dir), as_of)


@query
def version_sprawl_from_endpoints(spark, data_dir, as_of=DEFAULT_AS_OF):
    return ME.version_sprawl_from_endpoints(conform_endpoints(spark, data_dir, as_of), as_of)


@query
def app_health_hourly(spark, data_dir):
    sessions = CE.conform_app_sessions(feed(spark, data_dir, "app_sessions"), columns=APP_HEALTH_INPUT)
    return ME.app_health_hourly(sessions)


@query
def issue_trends(spark, data_dir, as_of=DEFAULT_AS_OF):
    return ME.issue_trends(issues_from_tickets(spark, data_dir, as_of), as_of)


def _endpoint_bronze(spark, data_dir):
    return {
        "app_sessions": ingest_app_sessions(spark, data_dir),
        "segment_samples": ingest_segment_samples(spark, data_dir),
        "endpoint_reports": ingest_endpoint_reports(spark, data_dir),
        "dns_log_lines": parse_dns_log_lines(spark, data_dir),
        "tickets": ingest_tickets(spark, data_dir),
    }


def _network_bronze(spark, data_dir):
    return {
        "alarms": ingest_alarms(spark, data_dir),
        "device_polls": ingest_device_polls(spark, data_dir),
        "app_transactions": ingest_app_transactions(spark, data_dir),
        "throughput_samples": ingest_throughput_samples(spark, data_dir),
        "inventory_records": ingest_inventory_records(spark, data_dir),
    }


@query
def ingestion_status(spark, data_dir, as_of=DEFAULT_AS_OF):
    return ME.endpoint_ingestion_status(spark, _endpoint_bronze(spark, data_dir), as_of)


@query
def ingestion_status_network(spark, data_dir, as_of=DEFAULT_AS_OF):
    return ME.network_ingestion_status(spark, _network_bronze(spark, data_dir), as_of)


# Gold: network family ----------------------------------------------------------


# Reports over several feeds ------------------------------------------------------

@query
def app_network_impact(spark, data_dir):
    columns = ("app_name", "user_email", "has_error", "experience_score", "response_time_ms", "network_segment")
    sessions = CE.conform_app_sessions(feed(spark, data_dir, "app_sessions"), columns=columns)
    return C.app_network_impact(sessions, conform_segment_samples(spark, data_dir))


@query
def alert_ticket_lead_time(spark, data_dir):
    return C.alert_ticket_lead_time(feed(spark, data_dir, "infra_alerts"), feed(spark, data_dir, "tickets"))


@query
def device_compliance_history(spark, data_dir):
    """The history as stored: one row for each day."""
    store = TableStore(spark, scratch_root(spark, "device-history"))
    store.write(H.device_compliance_history(feed(spark, data_dir, "endpoint_reports")), GOLD, "device_compliance_history")
    return store.read(GOLD, "device_compliance_history")


@query
def feed_quality_report(spark, data_dir):
    """The report over all feeds; each record is judged once, and the rejected ones land in a quarantine table."""
    store = TableStore(spark, scratch_root(spark, "feed-quality"))
    parts = [FQ.judge_records(feed(spark, data_dir, name), name) for name in ALL_FEEDS]
    store.write(functools.reduce(DataFrame.unionByName, parts), SILVER, "judged_records")
    judged = store.read(SILVER, "judged_records")
    store.write(FQ.quarantine(judged), SILVER, "quarantine")
    return FQ.feed_quality_report(judged)


@query
def recent_health_comparison(spark, data_dir, as_of=DEFAULT_AS_OF, lookbacks=H.LOOKBACK_HOURS):
    """Recent hours against the usual ones, from the hourly marts that a refresh of the two feeds stores."""
    store = TableStore(spark, scratch_root(spark, "recent-health"))
    RF.refresh_hours(spark, store, RF.parquet_feeds(data_dir, ("app_sessions", "segment_samples")), as_of)
    return H.recent_health_comparison(store.read(GOLD, "app_health_hourly"), store.read(GOLD, "segment_health_hourly"), as_of, lookbacks)


# KPI queries -------------------------------------------------------------------

@query
def app_kpis(spark, data_dir, as_of=DEFAULT_AS_OF):
    return K.app_kpis(app_health_from_sessions(spark, data_dir, as_of), as_of)


@query
def degraded_apps(spark, data_dir, as_of=DEFAULT_AS_OF, k=5):
    return K.degraded_apps(app_health_from_sessions(spark, data_dir, as_of), as_of, k)


@query
def app_list(spark, data_dir, as_of=DEFAULT_AS_OF, limit=100):
    return K.app_list(app_health_from_sessions(spark, data_dir, as_of), as_of, limit)


@query
def app_trend(spark, data_dir, app_name="Mission Portal", hours=24, as_of=DEFAULT_AS_OF):
    return K.app_trend(app_health_hourly(spark, data_dir), app_name, hours, as_of)


@query
def device_kpis(spark, data_dir, as_of=DEFAULT_AS_OF):
    return K.device_kpis(device_health_from_endpoints(spark, data_dir, as_of), as_of)


@query
def compliance_by_type(spark, data_dir, as_of=DEFAULT_AS_OF):
    return K.compliance_by_type(device_health_from_endpoints(spark, data_dir, as_of), as_of)


@query
def os_distribution(spark, data_dir, as_of=DEFAULT_AS_OF, k=20):
    return K.os_distribution(device_health_from_endpoints(spark, data_dir, as_of), as_of, k)


@query
def device_page(spark, data_dir, as_of=DEFAULT_AS_OF, compliance=None, page=0, size=50):
    return K.device_page(device_health_from_endpoints(spark, data_dir, as_of), as_of, compliance, page, size)


@query
def stale_noncompliant_devices(spark, data_dir, as_of=DEFAULT_AS_OF, k=10):
    return K.stale_noncompliant_devices(device_health_from_endpoints(spark, data_dir, as_of), k)


@query
def network_kpis(spark, data_dir, as_of=DEFAULT_AS_OF):
    return K.network_kpis(segment_health_from_samples(spark, data_dir, as_of), as_of)


@query
def top_root_causes(spark, data_dir, as_of=DEFAULT_AS_OF, k=10):
    return K.top_root_causes(root_cause_from_anomalies(spark, data_dir, as_of), as_of, k=k)


@query
def network_trend(spark, data_dir, as_of=DEFAULT_AS_OF):
    return K.network_trend(segment_health_hourly(spark, data_dir, as_of), as_of)


@query
def segment_list(spark, data_dir, as_of=DEFAULT_AS_OF, segment_type=None, limit=200):
    return K.segment_list(segment_health_from_samples(spark, data_dir, as_of), as_of, segment_type=segment_type, limit=limit)


@query
def dns_server_list(spark, data_dir, as_of=DEFAULT_AS_OF):
    return K.dns_server_list(dns_health_from_queries(spark, data_dir, as_of), as_of)


@query
def slowest_dns_servers(spark, data_dir, as_of=DEFAULT_AS_OF):
    return K.slowest_dns_servers(dns_health_from_queries(spark, data_dir, as_of))


@query
def issue_kpis(spark, data_dir, as_of=DEFAULT_AS_OF):
    return K.issue_kpis(issues_from_tickets(spark, data_dir, as_of), as_of)


@query
def issues_by_category(spark, data_dir, as_of=DEFAULT_AS_OF):
    return K.issues_by_category(issues_from_tickets(spark, data_dir, as_of), as_of)


@query
def trending_issues(spark, data_dir, as_of=DEFAULT_AS_OF, k=5):
    return K.trending_issues(issues_from_tickets(spark, data_dir, as_of), as_of, k=k)


@query
def top_issue_patterns(spark, data_dir, as_of=DEFAULT_AS_OF, k=5):
    return K.top_issue_patterns(issue_trends(spark, data_dir, as_of), as_of, k)


@query
def critical_open_issues(spark, data_dir, as_of=DEFAULT_AS_OF, k=10):
    return K.critical_open_issues(issues_from_tickets(spark, data_dir, as_of), k)


@query
def sprawl_kpis(spark, data_dir, as_of=DEFAULT_AS_OF):
    return K.sprawl_kpis(version_sprawl_from_endpoints(spark, data_dir, as_of), as_of)


@query
def worst_sprawl(spark, data_dir, as_of=DEFAULT_AS_OF, k=10):
    return K.worst_sprawl(version_sprawl_from_endpoints(spark, data_dir, as_of), as_of, k)


@query
def os_version_share(spark, data_dir, as_of=DEFAULT_AS_OF, k=15):
    return K.os_version_share(version_sprawl_from_endpoints(spark, data_dir, as_of), as_of, k)


@query
def versions_by_footprint(spark, data_dir, as_of=DEFAULT_AS_OF):
    return K.versions_by_footprint(version_sprawl_from_endpoints(spark, data_dir, as_of))


@query
def source_status_list(spark, data_dir, as_of=DEFAULT_AS_OF):
    return K.source_status_list(ingestion_status(spark, data_dir, as_of), as_of)


@query
def domain_status(spark, data_dir, as_of=DEFAULT_AS_OF):
    return K.domain_status(
        app_kpis(spark, data_dir, as_of),
        network_kpis(spark, data_dir, as_of),
        device_kpis(spark, data_dir, as_of),
        issue_kpis(spark, data_dir, as_of),
        sprawl_kpis(spark, data_dir, as_of),
    )


@query
def platform_summary(spark, data_dir, as_of=DEFAULT_AS_OF):
    apps = app_health_from_sessions(spark, data_dir, as_of)
    segments = segment_health_from_samples(spark, data_dir, as_of)
    causes = root_cause_from_anomalies(spark, data_dir, as_of)
    devices = device_health_from_endpoints(spark, data_dir, as_of)
    issues = issues_from_tickets(spark, data_dir, as_of)
    sprawl = version_sprawl_from_endpoints(spark, data_dir, as_of)
    return K.platform_summary(
        K.app_kpis(apps, as_of),
        K.degraded_apps(apps, as_of),
        K.network_kpis(segments, as_of),
        K.top_root_causes(causes, as_of),
        K.device_kpis(devices, as_of),
        K.compliance_by_type(devices, as_of),
        K.issue_kpis(issues, as_of),
        K.critical_open_issues(issues),
        K.sprawl_kpis(sprawl, as_of),
        K.worst_sprawl(sprawl, as_of),
        K.source_status_list(ingestion_status(spark, data_dir, as_of), as_of),
        as_of,
        trend=K.network_trend(segment_health_hourly(spark, data_dir, as_of), as_of),
        os_distribution=K.os_distribution(devices, as_of),
        by_category=K.issues_by_category(issues, as_of),
        trending=K.trending_issues(issues, as_of),
        os_share=K.os_version_share(sprawl, as_of),
    )


# Workforce -----------------------------------------------------------------------

def employees_table(spark, data_dir):
    return spark.read.schema(employee_schema()).parquet(f"{data_dir.rstrip('/')}/employees.parquet")


def employee_requests_table(spark, data_dir):
    return spark.read.schema(request_schema()).parquet(f"{data_dir.rstrip('/')}/employee_requests.parquet")


@query
def employee_page(spark, data_dir, department="OPS", page=0, size=25):
    return W.employee_page(employees_table(spark, data_dir), department, page, size)


@query
def employee_lookup(spark, data_dir):
    return W.employee_lookup(employees_table(spark, data_dir), employee_requests_table(spark, data_dir))


@query
def employee_search(spark, data_dir, keyword="an", department=None, location=None, band=None, limit=500):
    return W.employee_search(employees_table(spark, data_dir), keyword, department, location, band, limit)


@query
def normalize_employees(spark, data_dir):
    return W.normalize_requests(employee_requests_table(spark, data_dir))


@query
def validate_employees(spark, data_dir):
    return W.validate_requests(employee_requests_table(spark, data_dir))


@query
def dept_salary_summary(spark, data_dir):
    return W.dept_salary_summary(employees_table(spark, data_dir))


@query
def location_headcount(spark, data_dir):
    return W.location_headcount(employees_table(spark, data_dir))


@query
def salary_band_distribution(spark, data_dir):
    return W.salary_band_distribution(employees_table(spark, data_dir))


@query
def workforce_summary(spark, data_dir):
    employees = employees_table(spark, data_dir)
    return W.workforce_summary(W.dept_salary_summary(employees), W.location_headcount(employees))


@query
def upsert_employees(spark, data_dir):
    return W.upsert_employees(employees_table(spark, data_dir), employee_requests_table(spark, data_dir))


@query
def create_employees(spark, data_dir):
    return W.create_employees(employees_table(spark, data_dir), employee_requests_table(spark, data_dir))


@query
def update_employees(spark, data_dir):
    return W.update_employees(employees_table(spark, data_dir), employee_requests_table(spark, data_dir))


@query
def deactivate_employees(spark, data_dir):
    return W.deactivate_employees(employees_table(spark, data_dir), employee_requests_table(spark, data_dir))


@query
def transfer_employees(spark, data_dir):
    return W.transfer_employees(employees_table(spark, data_dir), employee_requests_table(spark, data_dir))


@query
def transfer_audit(spark, data_dir):
    return W.transfer_audit(employees_table(spark, data_dir), employee_requests_table(spark, data_dir))


@query
def batch_upsert_employees(spark, data_dir):
    return W.batch_upsert_employees(employees_table(spark, data_dir), employee_requests_table(spark, data_dir))


@query
def batch_upload_report(spark, data_dir):
    return W.batch_upload_report(employees_table(spark, data_dir), employee_requests_table(spark, data_dir))


@query
def employee_change_batch(spark, data_dir):
    """The employee table as stored by the change job, beside its transfer audit, upload reports and rejections."""
    store = TableStore(spark, scratch_root(spark, "employee-changes"))
    apply_employee_changes(spark, store, employee_requests_table(spark, data_dir), employees_table(spark, data_dir))
    return store.read(SILVER, EMPLOYEES)


@query
def workforce_refresh(spark, data_dir):
    """The payroll tables as rebuilt after the request log was applied and stored."""
    store = TableStore(spark, scratch_root(spark, "workforce"))
    apply_employee_changes(spark, store, employee_requests_table(spark, data_dir), employees_table(spark, data_dir))
    return payroll_overview(store)


# Whole jobs ------------------------------------------------------------------------
# Each run writes into a fresh folder under the session's shared checkpoint dir.

@query
def endpoint_refresh(spark, data_dir, as_of=DEFAULT_AS_OF):
    store = TableStore(spark, scratch_root(spark, "endpoint-refresh"))
    feeds = RF.parquet_feeds(data_dir, RF.ENDPOINT_FEEDS)
    return RF.results_frame(spark, RF.endpoint_refresh(spark, store, feeds, as_of))


@query
def network_refresh(spark, data_dir, as_of=DEFAULT_AS_OF):
    store = TableStore(spark, scratch_root(spark, "network-refresh"))
    feeds = RF.parquet_feeds(data_dir, RF.NETWORK_FEEDS)
    return RF.results_frame(spark, RF.network_refresh(spark, store, feeds, as_of))


@query
def refresh_single_source(spark, data_dir, source="ALL", as_of=DEFAULT_AS_OF):
    store = TableStore(spark, scratch_root(spark, "refresh"))
    feeds = RF.parquet_feeds(data_dir, RF.ENDPOINT_FEEDS + RF.NETWORK_FEEDS)
    return RF.results_frame(spark, RF.refresh_source(spark, store, feeds, source, as_of))


@query
def mart_readiness(spark, data_dir, as_of=DEFAULT_AS_OF):
    store = TableStore(spark, scratch_root(spark, "readiness"))
    RF.endpoint_refresh(spark, store, RF.parquet_feeds(data_dir, RF.ENDPOINT_FEEDS), as_of)
    return RF.mart_readiness(spark, store)
