-- One organisation's monthly revenue from 2026-01 to 2026-05, newest first.
WITH {revenue}
SELECT month, revenue_usd, credits_usd, taxes_usd, net_revenue_usd, billed_usd
FROM revenue
WHERE org_id = 'org_b64d935aa4b7' AND month BETWEEN '2026-01' AND '2026-05'
ORDER BY month DESC
