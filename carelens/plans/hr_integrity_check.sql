SELECT 'employees.employee_id unique' AS check_name, CAST(employee_id AS VARCHAR) AS value,
       COUNT(*) AS rows
FROM employees WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'employees.email unique', email, COUNT(*) FROM employees
WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1
UNION ALL
SELECT 'departments.department_id unique', CAST(department_id AS VARCHAR), COUNT(*)
FROM departments WHERE department_id IS NOT NULL GROUP BY department_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'jobs.job_id unique', job_id, COUNT(*) FROM jobs
WHERE job_id IS NOT NULL GROUP BY job_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'employees.job_id -> jobs.job_id', job_id, COUNT(*) FROM employees e
WHERE job_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM jobs j WHERE j.job_id = e.job_id)
GROUP BY job_id
UNION ALL
SELECT 'employees.department_id -> departments.department_id', CAST(department_id AS VARCHAR),
       COUNT(*)
FROM employees e
WHERE department_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM departments d WHERE d.department_id = e.department_id)
GROUP BY department_id
UNION ALL
SELECT 'employees.manager_id -> employees.employee_id', CAST(manager_id AS VARCHAR), COUNT(*)
FROM employees e
WHERE manager_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM employees m WHERE m.employee_id = e.manager_id)
GROUP BY manager_id
UNION ALL
SELECT 'departments.manager_id -> employees.employee_id', CAST(manager_id AS VARCHAR), COUNT(*)
FROM departments d
WHERE manager_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM employees m WHERE m.employee_id = d.manager_id)
GROUP BY manager_id
