-- Exact discrete 99th percentile of valid event cost.
WITH {valid},
ranked_cost AS (
    SELECT cost_usd_increment AS c,
           row_number() OVER (ORDER BY cost_usd_increment) AS r,
           count(*) OVER () AS n
    FROM valid
),
threshold AS (
    -- smallest cost with at least 99% of valid costs at or below it (NaN sorts last)
    SELECT coalesce(max(c) FILTER (WHERE r = ceil(CAST('0.99' AS DECIMAL(12, 9)) * n)), 0.0) AS t,
           count(*) AS n
    FROM ranked_cost
)
SELECT t AS threshold, n AS valid_events FROM threshold
