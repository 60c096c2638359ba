-- Active headcount per trimmed location with average salary and number of departments.
SELECT trim(location, ' ' || chr(9)) AS location, count(*) AS headcount,
       CAST(round(avg(salary), 2) AS DECIMAL(18,2)) AS avg_salary, count(DISTINCT department) AS dept_count
FROM employees WHERE status = 'ACTIVE' GROUP BY 1
ORDER BY headcount DESC, location ASC NULLS FIRST
