WITH staff AS (
    SELECT DISTINCT location, employee_id, salary FROM links JOIN employees USING (employee_id) WHERE kind = 'works_at'
), booked AS (
    SELECT location, employee_id, amount FROM links JOIN expenses USING (expense_id) WHERE kind = 'incurs'
)
SELECT o.location, o.rent,
       (SELECT count(*) FROM staff s WHERE s.location = o.location) AS staff_count,
       (SELECT coalesce(sum(salary), 0) FROM staff s WHERE s.location = o.location) AS payroll,
       (SELECT coalesce(sum(amount), 0) FROM booked b WHERE b.location = o.location) AS office_expenses,
       (SELECT coalesce(sum(amount), 0) FROM staff s JOIN booked USING (employee_id) WHERE s.location = o.location)
           AS staff_expenses
FROM offices o
