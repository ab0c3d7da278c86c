-- Employee rows without a separation record for the same company and employee.
SELECT e.company_id, e.employee_id, e.admission_date
FROM employee e
WHERE NOT EXISTS (SELECT 1 FROM employee_leave l
                  WHERE l.leave_code = 8 AND l.company_id = e.company_id AND l.employee_id = e.employee_id)
