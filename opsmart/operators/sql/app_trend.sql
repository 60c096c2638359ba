-- Mission Portal's hourly score, response time and errors over the 24 hours before 2026-04-01.
WITH kept AS (
  SELECT session_id, TRY_CAST("timestamp" AS TIMESTAMP) AS event_timestamp, trim(app_name, ' ' || chr(9)) AS app_name,
         lower(trim(user_email, ' ' || chr(9))) AS user_email, response_time_ms, experience_score, crash_flag AS is_crash,
         error_code <> 'NONE' AS has_error
  FROM app_sessions WHERE experience_score BETWEEN 0 AND 100 AND response_time_ms > 0 AND session_id IS NOT NULL
), s AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY event_timestamp DESC NULLS LAST,
      app_name DESC NULLS LAST, user_email DESC NULLS LAST, response_time_ms DESC NULLS LAST, experience_score DESC NULLS LAST,
      is_crash DESC NULLS LAST, has_error DESC NULLS LAST) AS rn FROM kept) WHERE rn = 1
)
SELECT app_name, hour_start AS timestamp, score AS experience_score, response AS response_time_ms, errors AS error_count
FROM (
  SELECT app_name, date_trunc('hour', event_timestamp) AS hour_start,
         round(CAST(avg(CAST(experience_score AS DECIMAL(28,10))) AS DECIMAL(38,10)), 1) AS score,
         round(CAST(avg(CAST(response_time_ms AS DECIMAL(28,10))) AS DECIMAL(38,10)), 0) AS response,
         count(*) FILTER (WHERE has_error) AS errors
  FROM s
  WHERE event_timestamp IS NOT NULL AND app_name = 'Mission Portal'
    AND date_trunc('hour', event_timestamp) >= TIMESTAMP '2026-03-31 00:00:00'
  GROUP BY app_name, date_trunc('hour', event_timestamp)
)
ORDER BY hour_start
