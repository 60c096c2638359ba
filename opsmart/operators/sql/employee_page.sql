-- First page of 25 of the OPS department's active staff, highest salary first.
WITH m AS (SELECT * FROM employees WHERE status = 'ACTIVE' AND department = 'OPS'),
     t AS (SELECT count(*) AS total FROM m)
SELECT m.*, t.total, CAST(ceil(t.total / 25.0) AS INTEGER) AS total_pages, 0 >= ceil(t.total / 25.0) - 1 AS last
FROM m, t ORDER BY salary DESC NULLS LAST, employee_id ASC LIMIT 25
