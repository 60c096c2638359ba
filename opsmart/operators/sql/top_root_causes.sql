-- The ten worst root causes with loss above 0.1, by loss then confidence.
WITH s AS (
  SELECT trim(segment_id, ' ' || chr(9)) AS segment_id, segment_type, trim(location, ' ' || chr(9)) AS location,
         round(packet_loss_pct, 3) AS loss, round(latency_ms, 1) AS latency, jitter_ms, bandwidth_util_pct, anomaly_flag,
         CASE WHEN anomaly_flag THEN anomaly_type ELSE 'NONE' END AS root_cause
  FROM segment_samples WHERE packet_loss_pct IS NOT NULL AND latency_ms > 0
), g AS (
  SELECT segment_id AS segment_name, segment_type, location, root_cause,
         round(CAST(avg(CAST(loss AS DECIMAL(28,10))) AS DECIMAL(38,10)), 3) AS packet_loss_rate, count(*) AS affected_flows
  FROM s WHERE anomaly_flag AND root_cause IS NOT NULL AND root_cause <> 'NONE' GROUP BY ALL
)
SELECT segment_name, root_cause, packet_loss_rate,
       CASE WHEN packet_loss_rate > 3 THEN 91.0 WHEN packet_loss_rate > 2 THEN 84.0 WHEN packet_loss_rate > 1 THEN 76.0 ELSE 68.0 END AS confidence,
       affected_flows, CASE WHEN packet_loss_rate > 2 THEN 'CRITICAL' WHEN packet_loss_rate > 1 THEN 'HIGH' ELSE 'MEDIUM' END AS severity
FROM g WHERE packet_loss_rate > 0.1
ORDER BY packet_loss_rate DESC, confidence DESC, segment_name ASC NULLS FIRST, segment_type ASC NULLS FIRST, location ASC NULLS FIRST,
         root_cause ASC NULLS FIRST LIMIT 10
