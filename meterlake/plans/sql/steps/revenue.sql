bills AS (
    -- one bill per (org_id, month): the smallest amounts, NULLs first
    SELECT org_id, month, revenue_usd, credits_usd, taxes_usd
    FROM billing_monthly
    WHERE org_id IS NOT NULL AND month IS NOT NULL
      AND coalesce(revenue_usd >= 0, TRUE) AND coalesce(credits_usd >= 0, TRUE) AND coalesce(taxes_usd >= 0, TRUE)
    QUALIFY row_number() OVER (PARTITION BY org_id, month
                               ORDER BY revenue_usd NULLS FIRST, credits_usd NULLS FIRST, taxes_usd NULLS FIRST) = 1
),
revenue AS (
    SELECT org_id, month,
           coalesce(revenue_usd, 0.0) AS revenue_usd,
           coalesce(credits_usd, 0.0) AS credits_usd,
           coalesce(taxes_usd, 0.0) AS taxes_usd,
           coalesce(revenue_usd, 0.0) - coalesce(credits_usd, 0.0) AS net_revenue_usd,
           coalesce(revenue_usd, 0.0) - coalesce(credits_usd, 0.0) + coalesce(taxes_usd, 0.0) AS billed_usd
    FROM bills
)
