-- Workforce totals over active staff (the per-department array is checked by the Spark tests).
WITH d AS (
  SELECT department, count(*) AS headcount, coalesce(sum(salary), 0) AS total_payroll FROM employees WHERE status = 'ACTIVE' GROUP BY 1
), l AS (SELECT DISTINCT trim(location, ' ' || chr(9)) FROM employees WHERE status = 'ACTIVE')
SELECT sum(headcount) AS total_headcount, CAST(sum(total_payroll) AS DECIMAL(18,2)) AS total_payroll,
       CASE WHEN sum(headcount) = 0 THEN 0.00 ELSE CAST(round(sum(total_payroll) / sum(headcount), 2) AS DECIMAL(18,2)) END AS avg_salary,
       count(*) AS department_count, (SELECT count(*) FROM l) AS location_count
FROM d
