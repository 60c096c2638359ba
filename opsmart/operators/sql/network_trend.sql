-- Network trend per HH:mm label over the 30 days before 2026-04-01.
WITH s AS (
  SELECT TRY_CAST("timestamp" AS TIMESTAMP) AS ts, trim(segment_id, ' ' || chr(9)) AS segment_id, segment_type,
         trim(location, ' ' || chr(9)) AS location, round(packet_loss_pct, 3) AS loss, round(latency_ms, 1) AS latency,
         jitter_ms, bandwidth_util_pct, anomaly_flag
  FROM segment_samples WHERE packet_loss_pct IS NOT NULL AND latency_ms > 0
), h AS (
  SELECT date_trunc('hour', ts) AS snapshot_hour, round(CAST(avg(CAST(loss AS DECIMAL(28,10))) AS DECIMAL(38,10)), 3) AS packet_loss_rate, round(CAST(avg(CAST(latency AS DECIMAL(28,10))) AS DECIMAL(38,10)), 1) AS avg_latency_ms,
         round(CAST(avg(CAST(bandwidth_util_pct AS DECIMAL(28,10))) AS DECIMAL(38,10)), 1) AS bandwidth_utilization
  FROM s WHERE ts IS NOT NULL GROUP BY date_trunc('hour', ts), segment_id, segment_type, location
)
SELECT strftime(snapshot_hour, '%H:%M') AS timestamp, round(CAST(avg(CAST(packet_loss_rate AS DECIMAL(28,10))) AS DECIMAL(38,10)), 3) AS packet_loss_rate,
       round(CAST(avg(CAST(avg_latency_ms AS DECIMAL(28,10))) AS DECIMAL(38,10)), 1) AS avg_latency_ms, round(CAST(avg(CAST(bandwidth_utilization AS DECIMAL(28,10))) AS DECIMAL(38,10)), 1) AS bandwidth_utilization
FROM h WHERE snapshot_hour >= TIMESTAMP '2026-03-02 00:00:00' GROUP BY 1 ORDER BY 1
