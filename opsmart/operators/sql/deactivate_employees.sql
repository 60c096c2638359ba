-- Active employees named by a deactivate request become inactive (the run-time stamp is left out).
SELECT employee_id, first_name, last_name, full_name, department, job_title, salary, salary_band, hire_date, location,
       CASE WHEN status = 'ACTIVE' AND employee_id IN (SELECT employee_id FROM employee_requests
                                                       WHERE kind = 'deactivate' AND employee_id IS NOT NULL)
            THEN 'INACTIVE' ELSE status END AS status
FROM employees
