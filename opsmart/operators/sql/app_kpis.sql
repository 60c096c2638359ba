-- Application headline figures for 2026-04-01.
WITH kept AS (
  SELECT session_id,
         TRY_CAST("timestamp" AS TIMESTAMP) AS event_timestamp,
         trim(app_name, ' ' || chr(9)) AS app_name, user_id,
         lower(trim(user_email, ' ' || chr(9))) AS user_email,
         device_id, device_name, response_time_ms, page_load_ms, experience_score, crash_flag, error_code,
         client_os, trim(location, ' ' || chr(9)) AS location, network_segment, data_source,
         crash_flag AS is_crash, error_code <> 'NONE' AS has_error,
         CASE WHEN experience_score < 50 THEN 'CRITICAL' WHEN experience_score < 70 THEN 'DEGRADED' ELSE 'HEALTHY' END AS health_status
  FROM app_sessions
  WHERE experience_score BETWEEN 0 AND 100 AND response_time_ms > 0 AND session_id IS NOT NULL
), s AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY event_timestamp DESC NULLS LAST, app_name DESC NULLS LAST,
      user_email DESC NULLS LAST, response_time_ms DESC NULLS LAST, experience_score DESC NULLS LAST,
      is_crash DESC NULLS LAST, has_error DESC NULLS LAST) AS rn
    FROM kept) WHERE rn = 1
), mart AS (
  SELECT app_name, round(CAST(avg(CAST(experience_score AS DECIMAL(28,10))) AS DECIMAL(38,10)), 1) AS experience_score, round(CAST(avg(CAST(response_time_ms AS DECIMAL(28,10))) AS DECIMAL(38,10)), 0) AS avg_response_time_ms,
         round(100.0 * count(*) FILTER (WHERE is_crash) / count(*), 2) AS crash_rate,
         round(100.0 * count(*) FILTER (WHERE has_error) / count(*), 2) AS error_rate,
         count(DISTINCT user_email) AS active_user_count, count(*) AS total_session_count
  FROM s GROUP BY app_name
), labelled AS (
  SELECT *, CASE WHEN experience_score < 50 THEN 'CRITICAL' WHEN experience_score < 70 THEN 'DEGRADED' ELSE 'HEALTHY' END AS health_status,
         CASE WHEN experience_score < 70 THEN round((70 - experience_score) / 70 * 100, 1) ELSE 0.0 END AS degradation_pct
  FROM mart
)
SELECT count(DISTINCT app_name) AS total_apps,
       count(*) FILTER (WHERE health_status = 'HEALTHY') AS healthy, count(*) FILTER (WHERE health_status = 'DEGRADED') AS degraded,
       count(*) FILTER (WHERE health_status = 'CRITICAL') AS critical, round(CAST(avg(CAST(experience_score AS DECIMAL(28,10))) AS DECIMAL(38,10)), 1) AS avg_score,
       round(CAST(avg(CAST(avg_response_time_ms AS DECIMAL(28,10))) AS DECIMAL(38,10)), 0) AS avg_response_ms, coalesce(sum(active_user_count), 0) AS total_users
FROM labelled
