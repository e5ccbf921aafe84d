-- Hours from a ticket's opening to its last closing, per organisation, month of closing and severity.
WITH opened AS (
    SELECT ticket_id, min(opened_at) AS opened FROM support_tickets GROUP BY ticket_id
),
closed AS (
    SELECT ticket_id, max(closed_at) AS closed FROM ticket_closings GROUP BY ticket_id HAVING max(closed_at) IS NOT NULL
),
spans AS (
    SELECT DISTINCT t.ticket_id, t.org_id, lower(trim(t.severity)) AS severity, greatest(c.closed, o.opened) AS closed,
           (epoch_us(greatest(c.closed, o.opened)) - epoch_us(o.opened)) / 3600000000.0 AS hours
    FROM support_tickets t JOIN opened o ON t.ticket_id = o.ticket_id JOIN closed c ON t.ticket_id = c.ticket_id
)
SELECT org_id, strftime(timezone('UTC', closed), '%Y-%m') AS month, severity, count(*) AS closed_tickets,
       avg(hours) AS mean_hours, median(hours) AS median_hours, max(hours) AS max_hours
FROM spans
GROUP BY ALL
