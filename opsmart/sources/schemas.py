"""Declared schemas of the raw feeds, in feed column order.

Every feed record also carries ``source_file``, the daily file it arrived in
(``<feed>_yyyyMMdd.<ext>``).
"""

from __future__ import annotations

from pyspark.sql.types import StructType

FEED_DDL = {
    "app_sessions": (
        "timestamp string, app_name string, user_id string, user_email string, device_id string, "
        "device_name string, session_id string, response_time_ms int, page_load_ms int, "
        "experience_score double, crash_flag boolean, error_code string, client_os string, "
        "location string, network_segment string, data_source string"
    ),
    "segment_samples": (
        "timestamp string, segment_id string, segment_type string, location string, src_ip string, "
        "dst_ip string, protocol string, bytes_in bigint, bytes_out bigint, packet_loss_pct double, "
        "latency_ms double, jitter_ms double, bandwidth_util_pct double, anomaly_flag boolean, "
        "anomaly_type string, data_source string"
    ),
    "endpoint_reports": (
        "timestamp string, device_id string, device_name string, device_type string, os_name string, "
        "os_version string, compliance_state string, last_check_in string, assigned_user string, "
        "location string, encryption_enabled boolean, firewall_enabled boolean, antivirus_enabled boolean, "
        "antivirus_definition_date string, health_score double, management_agent string, "
        "enrollment_status string, patch_level string, jailbroken boolean, data_source string"
    ),
    "dns_log_lines": "line string",
    "tickets": (
        "case_number string, subject string, description string, priority string, status string, "
        "category string, opened_date string, closed_date string, assigned_team string, "
        "affected_devices int, affected_users int, root_cause string, sla_breached boolean, "
        "mttr_minutes int, is_recurring boolean, occurrence_count int, source_system string, "
        "data_source string"
    ),
    "alarms": (
        "timestamp string, severity bigint, node string, location string, gms_theater string, "
        "gms_operations_center string, gms_qcode string, alert_group string, event_id string, "
        "alert_key string, summary string, tally bigint, acknowledged bigint, service string, "
        "node_alias string, remote_node_alias string, first_occurrence bigint, last_occurrence bigint, "
        "event_action string, host struct<hostname:string,geo:struct<lat:double,lon:double>,"
        "location:struct<site:struct<name:string,theater:string>>>"
    ),
    "device_polls": (
        "timestamp string, cycle_timestamp string, metric_family string, metric_family_display_name string, "
        "component_name string, equipt_type string, dcm_id string, poll_rate_ms bigint, "
        "host struct<hostname:string,ip:string,quadcode:string,geo_location:struct<lat:double,lon:double>,"
        "location:struct<site_name:string,theater:string,country:string>>, "
        "metrics struct<utilization:bigint,cpu_utilization_last_min:bigint>"
    ),
    "app_transactions": (
        "timestamp string, application_name string, application_group string, device_alias string, "
        "device_interface_alias string, client_host_ip_address string, server_host_ip_address string, "
        "server_port bigint, vlan_id bigint, successful_transactions bigint, failed_transactions bigint, "
        "timeouts bigint, peak_response_time bigint, total_response_time bigint"
    ),
    "throughput_samples": (
        "timestamp string, device_alias string, device_interface_alias string, application string, "
        "application_group string, vlan_id bigint, octets_in bigint, octets_out bigint, packets_in bigint, "
        "packets_out bigint, peak_bytes_out bigint"
    ),
    "inventory_records": (
        "device_name string, element string, admin_status string, op_status string, last_update bigint, "
        "ip_address string, version string, node_type string, bandwidth string, part_num string, "
        "serial_num string, fw_rev string, hw_rev string, description string, data_source string"
    ),
    "infra_alerts": (
        "alert_id string, timestamp string, device_name string, device_ip string, device_type string, "
        "alert_message string, severity string, component string, metric_name string, metric_value double, "
        "threshold_value double, acknowledged boolean, location string, assigned_team string, ticket_id string, "
        "data_source string"
    ),
    # Flow files are read without a declared schema; these are the fields that a table has even if no file holds them.
    "flows": (
        "event_created bigint, event_start string, event_reason string, host_name string, host_ip string, "
        "source_ip string, destination_ip string, source_port bigint, destination_port bigint, network_bytes bigint, "
        "network_packets bigint, network_transport string, network_type string, network_direction string, "
        "flow_locality string, flow_template_id bigint, flow_export_version_name string, "
        "observer_ingress_interface_id bigint, observer_egress_interface_id bigint, tcp_flags_tags array<string>"
    ),
}

EMPLOYEE_DDL = (
    "employee_id string, first_name string, last_name string, full_name string, department string, "
    "job_title string, salary decimal(18,2), salary_band string, hire_date date, location string, "
    "status string, _processed_at timestamp"
)
EMPLOYEE_REQUEST_DDL = (
    "seq bigint, kind string, batch_ref string, employee_id string, first_name string, last_name string, "
    "full_name string, department string, job_title string, salary decimal(18,2), hire_date date, "
    "location string, status string, from_dept string, to_dept string, reason string, "
    "requested_at timestamp"
)

AUDIT_DDL = "_ingested_at timestamp, _source_file string, _batch_date string"


def feed_schema(feed: str, with_source_file: bool = True) -> StructType:
    """The declared schema of a feed, optionally with its source_file column."""
    ddl = FEED_DDL[feed] + (", source_file string" if with_source_file else "")
    return StructType.fromDDL(ddl)


def employee_schema() -> StructType:
    return StructType.fromDDL(EMPLOYEE_DDL)


def request_schema() -> StructType:
    return StructType.fromDDL(EMPLOYEE_REQUEST_DDL)
