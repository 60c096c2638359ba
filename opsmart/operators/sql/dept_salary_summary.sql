-- Payroll summary per department of active staff.
SELECT department, count(*) AS headcount, CAST(round(avg(salary), 2) AS DECIMAL(18,2)) AS avg_salary,
       CAST(coalesce(sum(salary), 0) AS DECIMAL(18,2)) AS total_payroll, max(salary) AS max_salary, min(salary) AS min_salary,
       median(CAST(salary AS DOUBLE)) AS median_salary,
       100 * avg(CAST(salary AS DOUBLE)) / nullif(max(CAST(salary AS DOUBLE)), 0) AS avg_salary_pct_of_max
FROM employees WHERE status = 'ACTIVE' GROUP BY department
ORDER BY total_payroll DESC, department ASC NULLS FIRST
