"""Dashboard reads over the stored gold marts.

The refresh jobs write the marts; these functions answer the dashboard
queries from them (by dashboard mart name), so serving never recomputes
silver or gold. Either family's marts serve the same queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmart.config import DEFAULT_AS_OF
from opsmart.operators import kpis as K
from opsmart.plans.refresh import ENDPOINT_DASHBOARD, NETWORK_DASHBOARD
from opsmart.sources.tables import GOLD, TableStore

FAMILIES = {"endpoint": ENDPOINT_DASHBOARD, "network": NETWORK_DASHBOARD}


class Dashboard:
    """KPI queries over one store's marts of one family (``endpoint`` or ``network``)."""

    def __init__(self, store: TableStore, family: str = "endpoint", as_of=DEFAULT_AS_OF):
        self.store = store
        self.marts = FAMILIES[family]
        self.as_of = as_of

    def mart(self, dashboard_name: str) -> DataFrame:
        df = self.store.read(GOLD, self.marts[dashboard_name])
        if df is None:
            raise FileNotFoundError(f"mart {dashboard_name} has not been built")
        return df

    def app_kpis(self) -> DataFrame:
        return K.app_kpis(self.mart("app_health_summary"), self.as_of)

    def degraded_apps(self, k: int = 5) -> DataFrame:
        return K.degraded_apps(self.mart("app_health_summary"), self.as_of, k)

    def app_list(self, limit: int | None = 100) -> DataFrame:
        return K.app_list(self.mart("app_health_summary"), self.as_of, limit)

    def device_kpis(self) -> DataFrame:
        return K.device_kpis(self.mart("device_health_summary"), self.as_of)

    def compliance_by_type(self) -> DataFrame:
        return K.compliance_by_type(self.mart("device_health_summary"), self.as_of)

    def os_distribution(self, k: int = 20) -> DataFrame:
        return K.os_distribution(self.mart("device_health_summary"), self.as_of, k)

    def device_page(self, compliance: str | None = None, page: int = 0, size: int = 50) -> DataFrame:
        return K.device_page(self.mart("device_health_summary"), self.as_of, compliance, page, size)

    def network_kpis(self) -> DataFrame:
        return K.network_kpis(self.mart("network_performance_summary"), self.as_of)

    def top_root_causes(self, k: int = 10) -> DataFrame:
        return K.top_root_causes(self.mart("packet_loss_root_cause"), self.as_of, k=k)

    def segment_list(self, segment_type: str | None = None, limit: int | None = 200) -> DataFrame:
        return K.segment_list(self.mart("network_performance_summary"), self.as_of, segment_type=segment_type, limit=limit)

    def dns_server_list(self) -> DataFrame:
        return K.dns_server_list(self.mart("dns_metrics"), self.as_of)

    def issue_kpis(self) -> DataFrame:
        return K.issue_kpis(self.mart("top_issues_summary"), self.as_of)

    def issues_by_category(self) -> DataFrame:
        return K.issues_by_category(self.mart("top_issues_summary"), self.as_of)

    def trending_issues(self, k: int = 5) -> DataFrame:
        return K.trending_issues(self.mart("top_issues_summary"), self.as_of, k=k)

    def critical_open_issues(self, k: int | None = 10) -> DataFrame:
        return K.critical_open_issues(self.mart("top_issues_summary"), k)

    def sprawl_kpis(self) -> DataFrame:
        return K.sprawl_kpis(self.mart("version_sprawl_summary"), self.as_of)

    def worst_sprawl(self, k: int = 10) -> DataFrame:
        return K.worst_sprawl(self.mart("version_sprawl_summary"), self.as_of, k)

    def os_version_share(self, k: int = 15) -> DataFrame:
        return K.os_version_share(self.mart("version_sprawl_summary"), self.as_of, k)

    def source_status_list(self) -> DataFrame:
        return K.source_status_list(self.mart("data_source_ingestion_status"), self.as_of)

    def domain_status(self) -> DataFrame:
        return K.domain_status(self.app_kpis(), self.network_kpis(), self.device_kpis(), self.issue_kpis(), self.sprawl_kpis())

    def platform_summary(self) -> DataFrame:
        return K.platform_summary(
            self.app_kpis(), self.degraded_apps(), self.network_kpis(), self.top_root_causes(), self.device_kpis(),
            self.compliance_by_type(), self.issue_kpis(), self.critical_open_issues(), self.sprawl_kpis(),
            self.worst_sprawl(), self.source_status_list(), self.as_of,
            trend=self.network_trend(), os_distribution=self.os_distribution(), by_category=self.issues_by_category(),
            trending=self.trending_issues(), os_share=self.os_version_share(),
        )

    def network_trend(self) -> DataFrame:
        """Loss, latency and use by time of day; the network family keeps one point for each run."""
        hourly = self.store.read(GOLD, "segment_health_hourly")
        if hourly is None:
            hourly = self.mart("network_performance_summary").withColumn("snapshot_hour", F.date_trunc("hour", "last_updated"))
        return K.network_trend(hourly, self.as_of)

    def stale_noncompliant_devices(self) -> DataFrame:
        return K.stale_noncompliant_devices(self.mart("device_health_summary"))

    def slowest_dns_servers(self) -> DataFrame:
        return K.slowest_dns_servers(self.mart("dns_metrics"))

    def versions_by_footprint(self) -> DataFrame:
        return K.versions_by_footprint(self.mart("version_sprawl_summary"))
