-- Active staff whose name or title contains 'an', by name.
SELECT * FROM employees
WHERE status = 'ACTIVE' AND (lower(full_name) LIKE '%an%' OR lower(job_title) LIKE '%an%')
ORDER BY full_name ASC NULLS FIRST, employee_id LIMIT 500
