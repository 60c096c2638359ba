-- Per request: the sorted list of fields that fail the entry rules for its kind.
WITH c AS (
  SELECT seq, kind,
    CASE
      WHEN kind IN ('upsert', 'create', 'update') THEN list_filter([
        CASE WHEN regexp_replace(coalesce(first_name, ''), '\s', '', 'g') = '' THEN 'first_name' END,
        CASE WHEN regexp_replace(coalesce(last_name, ''), '\s', '', 'g') = '' THEN 'last_name' END,
        CASE WHEN regexp_replace(coalesce(department, ''), '\s', '', 'g') = '' THEN 'department' END,
        CASE WHEN regexp_replace(coalesce(job_title, ''), '\s', '', 'g') = '' THEN 'job_title' END,
        CASE WHEN regexp_replace(coalesce(location, ''), '\s', '', 'g') = '' THEN 'location' END,
        CASE WHEN salary IS NULL OR salary < 0 THEN 'salary' END,
        CASE WHEN hire_date IS NULL THEN 'hire_date' END], lambda x: x IS NOT NULL)
      WHEN kind = 'transfer' THEN list_filter([
        CASE WHEN regexp_replace(coalesce(employee_id, ''), '\s', '', 'g') = '' THEN 'employee_id' END,
        CASE WHEN regexp_replace(coalesce(from_dept, ''), '\s', '', 'g') = '' THEN 'from_dept' END,
        CASE WHEN regexp_replace(coalesce(to_dept, ''), '\s', '', 'g') = '' THEN 'to_dept' END], lambda x: x IS NOT NULL)
      WHEN kind = 'deactivate' THEN list_filter([
        CASE WHEN regexp_replace(coalesce(employee_id, ''), '\s', '', 'g') = '' THEN 'employee_id' END], lambda x: x IS NOT NULL)
      WHEN kind = 'batch' THEN list_filter([
        CASE WHEN first_name IS NULL THEN 'first_name' END,
        CASE WHEN salary IS NULL THEN 'salary' END], lambda x: x IS NOT NULL)
      ELSE []
    END AS errors
  FROM employee_requests
)
SELECT seq, kind, len(errors) = 0 AS valid, list_sort(list_distinct(errors)) AS errors FROM c
