-- Issue headline figures for the 30 days before 2026-04-01.
WITH t AS (
  SELECT case_number, upper(trim(priority, ' ' || chr(9))) AS priority, upper(trim(status, ' ' || chr(9))) AS status,
         upper(trim(category, ' ' || chr(9))) AS category, try_strptime(opened_date, '%Y-%m-%d %H:%M:%S') AS opened_at,
         try_strptime(closed_date, '%Y-%m-%d %H:%M:%S') AS resolved_at, mttr_minutes, sla_breached, is_recurring,
         regexp_extract(source_file, '(\d{8})', 1) AS batch
  FROM tickets WHERE case_number IS NOT NULL
), i AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY case_number
      ORDER BY batch DESC NULLS LAST, resolved_at IS NOT NULL DESC) AS rn FROM t) WHERE rn = 1
), w AS (SELECT * FROM i WHERE opened_at >= TIMESTAMP '2026-03-02 00:00:00')
SELECT count(*) FILTER (WHERE status <> 'RESOLVED' AND priority = 'P1') AS p1_open,
       count(*) FILTER (WHERE status <> 'RESOLVED' AND priority = 'P2') AS p2_open,
       count(*) FILTER (WHERE status <> 'RESOLVED' AND priority = 'P3') AS p3_open,
       count(*) FILTER (WHERE status <> 'RESOLVED' AND priority = 'P4') AS p4_open,
       count(*) FILTER (WHERE status <> 'RESOLVED') AS total_open,
       count(*) FILTER (WHERE status = 'RESOLVED' AND CAST(resolved_at AS DATE) = DATE '2026-04-01') AS resolved_today,
       round(CAST(CAST(avg(CAST(mttr_minutes AS DECIMAL(28,10))) FILTER (WHERE status = 'RESOLVED') AS DECIMAL(38,10)) / 60 AS DECIMAL(38,10)), 1) AS avg_mttr_hours,
       round(100.0 * count(*) FILTER (WHERE sla_breached) / nullif(count(*), 0), 1) AS sla_breach_rate
FROM w
