"""Flow records, the flow summary, and threshold alerts, on made-up rows."""

from __future__ import annotations

from opsmart.operators import conform_endpoint as CE

FLOW_DDL = (
    "event_created bigint, event_reason string, host_name string, host_ip string, source_ip string, "
    "destination_ip string, source_port bigint, destination_port bigint, network_bytes bigint, "
    "network_packets bigint, network_transport string, network_type string, network_direction string, "
    "flow_locality string, flow_template_id bigint, flow_export_version_name string, "
    "observer_ingress_interface_id bigint, observer_egress_interface_id bigint"
)


def _flow(ms, host, src, nbytes, direction="ingress", locality="private"):
    # Made-up flow records for the test.
    return (ms, "end", host, "10.9.0.1", src, "10.9.0.2", 1234, 443, nbytes, 10, "tcp", "ipv4", direction, locality, 1,
            "v9", 1, 2)


ALERT_DDL = (
    "alert_id string, timestamp string, device_name string, device_ip string, device_type string, "
    "alert_message string, severity string, component string, metric_name string, metric_value double, "
    "threshold_value double, acknowledged boolean, location string, assigned_team string, ticket_id string, "
    "data_source string"
)


def _alert(aid, ts, severity, value, threshold):
    # Made-up threshold alerts for the test.
    return (aid, ts, "sw1", "10.0.0.9", "Switch", "cpu high", severity, "cpu0", "cpu", value, threshold, False, "Site",
            "Ops", None, "TEST")


def test_alerts_rank_flag_and_percent(spark):
    rows = [
        _alert("a1", "2026-03-01T00:00:00Z", " critical ", 95.0, 80.0),
        _alert("a1", "2026-03-02T00:00:00Z", "High", 79.95, 80.0),
        _alert("a2", "2026-03-01T00:00:00Z", "weird", 5.0, 0.0),
        _alert(None, "2026-03-01T00:00:00Z", "LOW", 1.0, 2.0),
    ]
    out = {r.alert_id: r for r in CE.conform_infra_alerts(spark.createDataFrame(rows, ALERT_DDL)).collect()}
    assert set(out) == {"a1", "a2"}
    assert out["a1"].severity == "HIGH" and out["a1"].severity_rank == 2
    assert out["a1"].is_above_threshold is False and out["a1"].threshold_pct == 99.9
    assert out["a2"].severity_rank == 5 and out["a2"].threshold_pct == 0.0 and out["a2"].is_above_threshold is True
