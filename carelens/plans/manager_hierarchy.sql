SELECT e.employee_id, e.last_name, e.manager_id, m.last_name AS manager_last_name
FROM employees e LEFT JOIN employees m ON m.employee_id = e.manager_id
