SELECT employee_id,
       first_name || ' ' || last_name AS full_name,
       CAST(salary * 12 * (1 + COALESCE(commission_pct, 0)) AS DECIMAL(18, 2)) AS annual_total
FROM employees
