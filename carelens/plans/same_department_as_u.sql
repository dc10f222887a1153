SELECT employee_id, last_name, department_id
FROM employees
WHERE department_id IN (SELECT department_id FROM employees
                        WHERE lower(last_name) LIKE '%u%' AND department_id IS NOT NULL)
