-- Compliance per device type, largest type first.
WITH d AS (
  SELECT device_id, TRY_CAST("timestamp" AS TIMESTAMP) AS event_timestamp, device_name, device_type,
         trim(os_name, ' ' || chr(9)) AS os_name, trim(os_version, ' ' || chr(9)) AS os_version,
         upper(trim(compliance_state, ' ' || chr(9))) AS compliance_state, assigned_user, location, health_score,
         encryption_enabled,
         CAST(date_diff('day', CAST(TRY_CAST(last_check_in AS TIMESTAMP) AS DATE), DATE '2026-04-01') AS INTEGER) AS days_since_checkin
  FROM endpoint_reports WHERE device_id IS NOT NULL
), dev AS (
  SELECT * EXCLUDE (rn), os_version NOT IN ('7 SP1', '8.1', 'XP') AS is_os_supported, os_version IN ('11 23H2', '17.4', '14') AS is_os_latest
  FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_timestamp DESC NULLS LAST) AS rn FROM d) WHERE rn = 1
)
SELECT device_type, count(*) AS total, count(*) FILTER (WHERE compliance_state = 'COMPLIANT') AS compliant,
       count(*) FILTER (WHERE compliance_state = 'NON_COMPLIANT') AS non_compliant,
       round(100.0 * count(*) FILTER (WHERE compliance_state = 'COMPLIANT') / count(*), 1) AS compliance_rate
FROM dev GROUP BY device_type ORDER BY total DESC, device_type ASC NULLS FIRST
