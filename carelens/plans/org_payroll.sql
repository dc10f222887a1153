WITH RECURSIVE above (employee_id, boss, salary, steps) USING KEY (employee_id, boss) AS (
  SELECT employee_id, manager_id, salary, 1 FROM employees WHERE manager_id IS NOT NULL
  UNION
  SELECT a.employee_id, m.manager_id, a.salary, a.steps + 1 FROM above a JOIN employees m ON m.employee_id = a.boss
  WHERE m.manager_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM recurring.above r WHERE r.employee_id = a.employee_id AND r.boss = m.manager_id))
SELECT e.employee_id, e.last_name, (SELECT COUNT(*) FROM employees d WHERE d.manager_id = e.employee_id AND d.employee_id <> e.employee_id) AS direct_reports,
       COUNT(*) AS all_reports, MAX(steps) AS levels, SUM(COALESCE(a.salary, 0)) AS payroll
FROM above a JOIN employees e ON e.employee_id = a.boss WHERE a.employee_id <> a.boss
GROUP BY e.employee_id, e.last_name
