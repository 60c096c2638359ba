-- Active staff per recomputed salary band.
SELECT CASE WHEN salary IS NULL OR salary < 50000 THEN 'BAND_1_ENTRY' WHEN salary < 80000 THEN 'BAND_2_MID'
            WHEN salary < 120000 THEN 'BAND_3_SENIOR' WHEN salary < 180000 THEN 'BAND_4_LEAD' ELSE 'BAND_5_EXEC' END AS salary_band,
       count(*) AS employee_count, CAST(round(avg(salary), 2) AS DECIMAL(18,2)) AS avg_salary,
       CAST(coalesce(sum(salary), 0) AS DECIMAL(18,2)) AS total_payroll
FROM employees WHERE status = 'ACTIVE' GROUP BY 1 ORDER BY 1
