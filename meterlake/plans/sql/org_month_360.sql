-- One row per organisation and month that usage, billing, tickets, surveys or marketing touches know of.
WITH {valid},
{silver},
{gold},
{overview},
{nps},
{tickets},
monthly_tickets AS (
    SELECT org_id, strftime(ticket_date, '%Y-%m') AS month, sum(tickets) AS tickets, coalesce(sum(tickets) FILTER (WHERE severity = 'critical'), 0) AS critical_tickets
    FROM tickets WHERE org_id IS NOT NULL
    GROUP BY ALL
),
touches AS (
    SELECT org_id, strftime(timezone('UTC', touched_at), '%Y-%m') AS month, count(*) AS touches
    FROM marketing_touches WHERE org_id IS NOT NULL AND touched_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
    GROUP BY ALL
),
seen AS (
    SELECT org_id, month FROM overview UNION SELECT org_id, month FROM monthly_tickets
    UNION SELECT org_id, month FROM nps UNION SELECT org_id, month FROM touches
)
SELECT s.org_id, s.month, o.usage_cost_usd, o.billed_usd, coalesce(t.tickets, 0) AS tickets, coalesce(t.critical_tickets, 0) AS critical_tickets,
       coalesce(n.responses, 0) AS responses, n.nps, coalesce(m.touches, 0) AS touches, p.region, p.plan
FROM seen s
LEFT JOIN overview o USING (org_id, month) LEFT JOIN monthly_tickets t USING (org_id, month) LEFT JOIN nps n USING (org_id, month)
LEFT JOIN touches m USING (org_id, month) LEFT JOIN org_profile p ON p.org_id = s.org_id
