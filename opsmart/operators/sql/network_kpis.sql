-- Network headline figures (all segment rows are stamped with the as-of time).
WITH s AS (
  SELECT TRY_CAST("timestamp" AS TIMESTAMP) AS ts, trim(segment_id, ' ' || chr(9)) AS segment_id, segment_type,
         trim(location, ' ' || chr(9)) AS location, round(packet_loss_pct, 3) AS loss, round(latency_ms, 1) AS latency,
         jitter_ms, bandwidth_util_pct, anomaly_flag
  FROM segment_samples WHERE packet_loss_pct IS NOT NULL AND latency_ms > 0
), m AS (
  SELECT segment_id, round(CAST(avg(CAST(loss AS DECIMAL(28,10))) AS DECIMAL(38,10)), 3) AS packet_loss_rate, round(CAST(avg(CAST(latency AS DECIMAL(28,10))) AS DECIMAL(38,10)), 1) AS avg_latency_ms,
         round(100 - CAST(avg(CAST(loss AS DECIMAL(28,10))) AS DECIMAL(38,10)), 2) AS availability_rate, count(*) FILTER (WHERE anomaly_flag) AS anomaly_count,
         CASE WHEN round(CAST(avg(CAST(loss AS DECIMAL(28,10))) AS DECIMAL(38,10)), 3) > 2 THEN 'CRITICAL' WHEN round(CAST(avg(CAST(loss AS DECIMAL(28,10))) AS DECIMAL(38,10)), 3) > 1 THEN 'DEGRADED' ELSE 'HEALTHY' END AS health_status
  FROM s GROUP BY segment_id, segment_type, location
)
SELECT count(DISTINCT segment_id) AS total_segments, count(*) FILTER (WHERE health_status = 'HEALTHY') AS healthy,
       count(*) FILTER (WHERE health_status = 'DEGRADED') AS degraded, count(*) FILTER (WHERE health_status = 'CRITICAL') AS critical,
       round(CAST(avg(CAST(packet_loss_rate AS DECIMAL(28,10))) AS DECIMAL(38,10)), 3) AS avg_packet_loss, round(CAST(avg(CAST(avg_latency_ms AS DECIMAL(28,10))) AS DECIMAL(38,10)), 1) AS avg_latency,
       round(CAST(avg(CAST(availability_rate AS DECIMAL(28,10))) AS DECIMAL(38,10)), 2) AS avg_availability, coalesce(sum(anomaly_count), 0) AS total_anomalies
FROM m
