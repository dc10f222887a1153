SELECT employee_id, first_name, last_name, department_id, email
FROM employees
WHERE strip_accents(lower(first_name)) LIKE '%e' OR strip_accents(lower(last_name)) LIKE '__a%'
