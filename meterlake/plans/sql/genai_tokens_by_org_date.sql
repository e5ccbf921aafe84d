-- Generative-AI tokens and their cost per organisation and day.
WITH {valid},
{silver},
tokens AS (SELECT * FROM silver WHERE genai_tokens > 0)
SELECT org_id, usage_date, CASE WHEN count(*) FILTER (WHERE isnan(genai_tokens) OR isinf(genai_tokens)) > 0 THEN sum(genai_tokens) ELSE CAST(sum(CAST(CASE WHEN isfinite(genai_tokens) THEN genai_tokens END AS DECIMAL(38, 10))) AS DOUBLE) END AS genai_tokens, CASE WHEN count(*) FILTER (WHERE isnan(cost_usd_increment) OR isinf(cost_usd_increment)) > 0 THEN sum(cost_usd_increment) ELSE CAST(sum(CAST(CASE WHEN isfinite(cost_usd_increment) THEN cost_usd_increment END AS DECIMAL(38, 10))) AS DOUBLE) END AS cost_usd
FROM tokens
GROUP BY org_id, usage_date
