-- Each valid event with its organisation's region and plan.
WITH {valid},
{silver}
SELECT event_id, org_id, region, plan FROM silver
