-- The ten costliest rows of the Gold mart; NaN is above every number.
WITH {valid},
{silver},
{gold}
SELECT CAST(row_number() OVER (ORDER BY daily_cost_usd DESC NULLS LAST, org_id NULLS LAST, service NULLS LAST, usage_date NULLS LAST) AS INTEGER) AS rank, *
FROM gold
QUALIFY rank <= 10
