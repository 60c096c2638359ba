-- The fifteen largest OS versions with their share of all OS devices.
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
), g AS (
  SELECT os_name AS software_name, os_version AS version, is_os_supported AS is_supported, is_os_latest AS is_latest,
         count(*) AS device_count FROM dev GROUP BY ALL
), sprawl AS (
  SELECT *, 'OS' AS software_type, count(version) OVER (PARTITION BY software_name) AS version_count,
         NOT is_supported AS has_vulnerabilities FROM g
)
SELECT software_name AS name, version, device_count AS count,
       round(100.0 * device_count / sum(device_count) OVER (), 1) AS percentage, is_supported
FROM sprawl ORDER BY device_count DESC, software_name ASC NULLS FIRST, version ASC NULLS FIRST, is_supported ASC NULLS FIRST LIMIT 15
