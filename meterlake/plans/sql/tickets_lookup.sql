-- One organisation's tickets per day and severity, March to May 2026, newest first.
WITH {tickets}
SELECT ticket_date, severity, tickets
FROM tickets
WHERE org_id = 'org_b64d935aa4b7' AND ticket_date BETWEEN DATE '2026-03-01' AND DATE '2026-05-31'
ORDER BY ticket_date DESC, severity ASC NULLS LAST
