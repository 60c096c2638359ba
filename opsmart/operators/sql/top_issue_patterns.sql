-- Today's five most frequent patterns of the trend table.
WITH t AS (
  SELECT case_number, upper(trim(category, ' ' || chr(9))) AS category, try_strptime(opened_date, '%Y-%m-%d %H:%M:%S') AS opened_at,
         try_strptime(closed_date, '%Y-%m-%d %H:%M:%S') AS closed, is_recurring, regexp_extract(source_file, '(\d{8})', 1) AS batch
  FROM tickets WHERE case_number IS NOT NULL
), i AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY case_number
      ORDER BY batch DESC NULLS LAST, closed IS NOT NULL DESC) AS rn FROM t) WHERE rn = 1
), g AS (
  SELECT category AS pattern, count(*) AS n FROM i WHERE is_recurring AND opened_at >= TIMESTAMP '2026-03-02 00:00:00' GROUP BY 1
)
SELECT pattern, n AS occurrence_count, pattern AS affected_component,
       CASE WHEN n > 50 THEN 'INCREASING' WHEN n > 20 THEN 'STABLE' ELSE 'DECREASING' END AS trend, DATE '2026-04-01' AS analysis_date
FROM g ORDER BY occurrence_count DESC, pattern ASC NULLS FIRST LIMIT 5
