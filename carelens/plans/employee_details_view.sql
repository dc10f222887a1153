SELECT e.employee_id, e.first_name, e.last_name, e.salary, e.commission_pct, e.job_id, j.job_title,
       e.department_id, d.department_name, d.location_id, d.city, d.state_province, d.country_name,
       d.region_name
FROM employees e
LEFT JOIN jobs j ON j.job_id = e.job_id
LEFT JOIN departments d ON d.department_id = e.department_id
