WITH j AS (SELECT job_id, SUM(salary) AS s, COUNT(salary) AS n FROM employees
           WHERE salary IS NOT NULL GROUP BY job_id),
     d AS (SELECT department_id, SUM(salary) AS s, COUNT(salary) AS n FROM employees
           WHERE salary IS NOT NULL AND department_id IS NOT NULL GROUP BY department_id)
SELECT 'lowest_job' AS kind, j.job_id AS group_id, jobs.job_title AS group_name,
       CAST(j.s AS DOUBLE) / j.n AS avg_salary
FROM j LEFT JOIN jobs ON jobs.job_id = j.job_id
WHERE NOT EXISTS (SELECT 1 FROM j j2 WHERE j2.s * j.n < j.s * j2.n)
UNION ALL
SELECT 'highest_department', CAST(d.department_id AS VARCHAR), departments.department_name,
       CAST(d.s AS DOUBLE) / d.n
FROM d LEFT JOIN departments ON departments.department_id = d.department_id
WHERE NOT EXISTS (SELECT 1 FROM d d2 WHERE d2.s * d.n > d.s * d2.n)
