-- The ten oldest unresolved P1 and P2 cases, P1 first.
WITH t AS (
  SELECT case_number, subject, upper(trim(priority, ' ' || chr(9))) AS priority, upper(trim(status, ' ' || chr(9))) AS status,
         try_strptime(opened_date, '%Y-%m-%d %H:%M:%S') AS opened_at, try_strptime(closed_date, '%Y-%m-%d %H:%M:%S') AS closed,
         regexp_extract(source_file, '(\d{8})', 1) AS batch
  FROM tickets WHERE case_number IS NOT NULL
), i AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY case_number
      ORDER BY batch DESC NULLS LAST, closed IS NOT NULL DESC) AS rn FROM t) WHERE rn = 1
)
SELECT case_number AS issue_id, priority AS severity, status, opened_at
FROM i WHERE priority IN ('P1', 'P2') AND status <> 'RESOLVED'
ORDER BY severity, opened_at ASC NULLS FIRST, issue_id LIMIT 10
