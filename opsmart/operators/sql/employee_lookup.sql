-- Employees named by any request, whatever their status.
SELECT * FROM employees WHERE employee_id IN (SELECT employee_id FROM employee_requests WHERE employee_id IS NOT NULL)
