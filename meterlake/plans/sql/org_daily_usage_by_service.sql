-- The Gold mart: daily cost and usage per organisation and service.
WITH {valid},
{silver},
{gold}
SELECT * FROM gold
