SELECT e.employee_id, e.last_name, e.department_id, e.salary,
       CAST(a.s AS DOUBLE) / a.n AS dept_avg_salary
FROM employees e
JOIN (SELECT department_id, SUM(salary) AS s, COUNT(salary) AS n FROM employees
      WHERE department_id IS NOT NULL GROUP BY department_id) a
  ON a.department_id = e.department_id
WHERE e.salary * a.n > a.s
