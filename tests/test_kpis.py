"""Paging and limits of the dashboard list queries."""

from __future__ import annotations

from opsmart.operators import kpis as K
from opsmart.plans import queries as Q


def test_device_pages_tile_the_full_order(spark, sf001):
    mart = Q.device_health_from_endpoints(spark, sf001).cache()
    total = mart.count()
    seen = []
    size = 17
    for page in range(total // size + 2):
        seen += [r.device_id for r in K.device_page(mart, page=page, size=size).collect()]
    assert len(seen) == total == len(set(seen))
    full = [r.device_id for r in mart.orderBy(mart.health_score.asc_nulls_first(), mart.device_id).collect()]
    assert seen == full
    state = "NON_COMPLIANT"
    some = K.device_page(mart, compliance=state, size=1000).collect()
    assert len(some) == mart.filter(mart.compliance_state == state).count()
    assert K.device_page(mart, page=10_000).count() == 0


def test_list_limits_are_parameters(spark, sf001):
    apps = Q.app_health_from_sessions(spark, sf001).cache()
    assert K.app_list(apps, limit=None).count() == apps.count()
    assert K.app_list(apps, limit=3).count() == 3
    issues = Q.issues_from_tickets(spark, sf001)
    every = K.critical_open_issues(issues, k=None)
    assert every.count() >= K.critical_open_issues(issues).count()
    severities = [r.severity for r in every.collect()]
    assert severities == sorted(severities)
