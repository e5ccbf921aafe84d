-- Tickets opened, closed and still open per organisation and UTC day, March to May 2026.
WITH opened AS (
    SELECT ticket_id, min(opened_at) AS opened FROM support_tickets GROUP BY ticket_id
),
closed AS (
    SELECT ticket_id, max(closed_at) AS closed FROM ticket_closings GROUP BY ticket_id
),
spans AS (
    SELECT DISTINCT t.ticket_id, t.org_id, CAST(timezone('UTC', o.opened) AS DATE) AS opened_on,
           CASE WHEN c.closed IS NOT NULL THEN CAST(timezone('UTC', greatest(c.closed, o.opened)) AS DATE) END AS closed_on
    FROM support_tickets t JOIN opened o ON t.ticket_id = o.ticket_id LEFT JOIN closed c ON t.ticket_id = c.ticket_id
),
days AS (
    SELECT CAST(d AS DATE) AS backlog_date FROM range(DATE '2026-03-01', DATE '2026-06-01', INTERVAL 1 DAY) AS r(d)
)
SELECT org_id, backlog_date,
       count(*) FILTER (WHERE opened_on = backlog_date) AS opened_tickets,
       count(*) FILTER (WHERE closed_on = backlog_date) AS closed_tickets,
       count(*) FILTER (WHERE closed_on IS NULL OR closed_on > backlog_date) AS open_tickets
FROM spans JOIN days ON opened_on <= backlog_date AND (closed_on IS NULL OR closed_on >= backlog_date)
GROUP BY org_id, backlog_date
