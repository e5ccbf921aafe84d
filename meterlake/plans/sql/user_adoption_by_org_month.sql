-- Active, generative-AI and registered users per organisation and month.
WITH {valid},
registered AS (
    SELECT DISTINCT org_id, user_id FROM org_users WHERE org_id IS NOT NULL AND user_id IS NOT NULL
),
active AS (
    SELECT org_id, strftime(usage_date, '%Y-%m') AS month, user_id, bool_or(genai_tokens > 0) AS genai
    FROM valid WHERE user_id IS NOT NULL
    GROUP BY ALL
)
SELECT a.org_id, a.month, count(*) AS active_users, count(*) FILTER (WHERE a.genai) AS genai_users,
       coalesce(any_value(s.n), 0) AS registered_users, count(r.user_id) / any_value(s.n) AS adoption
FROM active a
LEFT JOIN registered r ON a.org_id = r.org_id AND a.user_id = r.user_id
LEFT JOIN (SELECT org_id, count(*) AS n FROM registered GROUP BY org_id) s ON a.org_id = s.org_id
GROUP BY a.org_id, a.month
