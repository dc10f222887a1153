SELECT g.department_id, d.department_name, g.employees, g.min_salary, g.max_salary, g.avg_salary
FROM (SELECT department_id, COUNT(*) AS employees, MIN(salary) AS min_salary,
             MAX(salary) AS max_salary, CAST(AVG(salary) AS DOUBLE) AS avg_salary
      FROM employees GROUP BY department_id) g
LEFT JOIN departments d ON d.department_id = g.department_id
WHERE g.min_salary > 5000
