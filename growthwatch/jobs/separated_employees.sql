-- Employees with separation records: how many (repeats counted) and the first start.
SELECT e.company_id, e.employee_id, count(*) AS records, min(l.start_date) AS first_start
FROM employee e
JOIN employee_leave l ON l.company_id = e.company_id AND l.employee_id = e.employee_id
WHERE l.leave_code = 8
GROUP BY e.company_id, e.employee_id
