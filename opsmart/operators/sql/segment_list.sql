-- Segments by packet loss, worst first (p95 left out: it is approximate).
WITH s AS (
  SELECT trim(segment_id, ' ' || chr(9)) AS segment_id, segment_type, trim(location, ' ' || chr(9)) AS location,
         round(packet_loss_pct, 3) AS loss, round(latency_ms, 1) AS latency, jitter_ms, bandwidth_util_pct, anomaly_flag,
         CASE WHEN anomaly_flag THEN anomaly_type ELSE 'NONE' END AS root_cause
  FROM segment_samples WHERE packet_loss_pct IS NOT NULL AND latency_ms > 0
)
SELECT segment_id, segment_id AS segment_name, segment_type, location,
       round(CAST(avg(CAST(loss AS DECIMAL(28,10))) AS DECIMAL(38,10)), 3) AS packet_loss_rate,
       round(CAST(avg(CAST(latency AS DECIMAL(28,10))) AS DECIMAL(38,10)), 1) AS avg_latency_ms,
       round(CAST(avg(CAST(jitter_ms AS DECIMAL(28,10))) AS DECIMAL(38,10)), 2) AS jitter_ms,
       round(CAST(avg(CAST(bandwidth_util_pct AS DECIMAL(28,10))) AS DECIMAL(38,10)), 1) AS bandwidth_utilization,
       count(*) AS total_flows, count(*) FILTER (WHERE anomaly_flag) AS anomaly_count
FROM s GROUP BY segment_id, segment_type, location
ORDER BY packet_loss_rate DESC NULLS LAST, segment_id ASC NULLS FIRST, segment_type ASC NULLS FIRST, location ASC NULLS FIRST LIMIT 200
