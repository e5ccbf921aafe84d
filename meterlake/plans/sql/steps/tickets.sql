one_ticket AS (
    SELECT ticket_id, org_id, opened_at, severity
    FROM support_tickets
    WHERE ticket_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticket_id
                               ORDER BY org_id NULLS FIRST, opened_at NULLS FIRST, severity NULLS FIRST) = 1
),
tickets AS (
    SELECT org_id, CAST(timezone('UTC', opened_at) AS DATE) AS ticket_date, lower(trim(severity)) AS severity,
           count(*) AS tickets
    FROM one_ticket
    GROUP BY ALL
)
