-- Valid events per organisation, and the fewest buckets of 1000 events that hold them.
WITH {valid}
SELECT org_id, count(*) AS events, sum(cost_usd_increment) AS cost_usd, CAST(ceil(count(*) / 1000.0) AS INTEGER) AS buckets,
       least(count(*), 1000) AS largest_bucket
FROM valid
WHERE org_id IS NOT NULL
GROUP BY org_id
