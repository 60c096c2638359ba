-- Valid updates of existing employees; the last request per id sets eight columns (run-time stamp left out).
WITH r AS (
  SELECT seq, employee_id, first_name, last_name, coalesce(full_name, concat_ws(' ', first_name, last_name)) AS full_name,
         job_title, salary,
         CASE WHEN salary IS NULL OR salary < 50000 THEN 'BAND_1_ENTRY' WHEN salary < 80000 THEN 'BAND_2_MID'
              WHEN salary < 120000 THEN 'BAND_3_SENIOR' WHEN salary < 180000 THEN 'BAND_4_LEAD' ELSE 'BAND_5_EXEC' END AS salary_band,
         location, coalesce(status, 'ACTIVE') AS status
  FROM employee_requests
  WHERE kind = 'update' AND employee_id IS NOT NULL
    AND regexp_replace(coalesce(first_name, ''), '\s', '', 'g') <> '' AND regexp_replace(coalesce(last_name, ''), '\s', '', 'g') <> ''
    AND regexp_replace(coalesce(department, ''), '\s', '', 'g') <> '' AND regexp_replace(coalesce(job_title, ''), '\s', '', 'g') <> ''
    AND regexp_replace(coalesce(location, ''), '\s', '', 'g') <> '' AND salary IS NOT NULL AND salary >= 0 AND hire_date IS NOT NULL
), last_ AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY seq DESC) = 1)
SELECT e.employee_id,
       coalesce2.first_name, coalesce2.last_name, coalesce2.full_name, e.department, coalesce2.job_title, coalesce2.salary,
       coalesce2.salary_band, e.hire_date, coalesce2.location, coalesce2.status
FROM employees e LEFT JOIN last_ l ON e.employee_id = l.employee_id,
LATERAL (SELECT CASE WHEN l.employee_id IS NULL THEN e.first_name ELSE l.first_name END AS first_name,
                CASE WHEN l.employee_id IS NULL THEN e.last_name ELSE l.last_name END AS last_name,
                CASE WHEN l.employee_id IS NULL THEN e.full_name ELSE l.full_name END AS full_name,
                CASE WHEN l.employee_id IS NULL THEN e.job_title ELSE l.job_title END AS job_title,
                CASE WHEN l.employee_id IS NULL THEN e.salary ELSE l.salary END AS salary,
                CASE WHEN l.employee_id IS NULL THEN e.salary_band ELSE l.salary_band END AS salary_band,
                CASE WHEN l.employee_id IS NULL THEN e.location ELSE l.location END AS location,
                CASE WHEN l.employee_id IS NULL THEN e.status ELSE l.status END AS status) AS coalesce2
