-- First page of 50 of the device list, least healthy first.
WITH d AS (
  SELECT device_id, TRY_CAST("timestamp" AS TIMESTAMP) AS event_timestamp, device_name, device_type,
         trim(os_name, ' ' || chr(9)) AS os_name, trim(os_version, ' ' || chr(9)) AS os_version,
         upper(trim(compliance_state, ' ' || chr(9))) AS compliance_state, health_score, enrollment_status,
         TRY_CAST(last_check_in AS TIMESTAMP) AS last_check_in, assigned_user, location, encryption_enabled,
         firewall_enabled, antivirus_enabled, management_agent
  FROM endpoint_reports WHERE device_id IS NOT NULL
), dev AS (
  SELECT * EXCLUDE (rn, event_timestamp) FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_timestamp DESC NULLS LAST) AS rn FROM d) WHERE rn = 1
)
SELECT * FROM dev ORDER BY health_score ASC NULLS FIRST, device_id ASC LIMIT 50
