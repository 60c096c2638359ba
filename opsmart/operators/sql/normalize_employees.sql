-- Stored form of employee requests: recomputed band, default full name and status.
SELECT seq, employee_id, first_name, last_name,
       coalesce(full_name, concat_ws(' ', first_name, last_name)) AS full_name, department, job_title, salary,
       CASE WHEN salary IS NULL OR salary < 50000 THEN 'BAND_1_ENTRY' WHEN salary < 80000 THEN 'BAND_2_MID'
            WHEN salary < 120000 THEN 'BAND_3_SENIOR' WHEN salary < 180000 THEN 'BAND_4_LEAD' ELSE 'BAND_5_EXEC' END AS salary_band,
       hire_date, location, coalesce(status, 'ACTIVE') AS status
FROM employee_requests WHERE kind IN ('upsert', 'create', 'update', 'batch')
