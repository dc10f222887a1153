SELECT employee_id, hire_date,
       CAST(DATE '2025-01-01' - hire_date AS INTEGER) AS days,
       (DATE '2025-01-01' - hire_date) / 365.0 AS years,
       CAST(trunc((DATE '2025-01-01' - hire_date) / 365.0) AS BIGINT) AS whole_years
FROM employees
WHERE year(hire_date) >= 1997
