one_answer AS (
    SELECT survey_id, org_id, answered_at, score
    FROM nps_surveys
    WHERE survey_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY survey_id
                               ORDER BY org_id NULLS FIRST, answered_at NULLS FIRST, score NULLS FIRST) = 1
),
nps AS (
    SELECT org_id, strftime(timezone('UTC', answered_at), '%Y-%m') AS month,
           count(*) AS responses,
           CAST(count(*) FILTER (WHERE score >= 9) AS BIGINT) AS promoters,
           CAST(count(*) FILTER (WHERE score < 7) AS BIGINT) AS detractors,
           100.0 * (count(*) FILTER (WHERE score >= 9) - count(*) FILTER (WHERE score < 7)) / count(*) AS nps
    FROM one_answer
    WHERE org_id IS NOT NULL AND score BETWEEN 0 AND 10
    GROUP BY ALL
)
