-- Usage cost, billed revenue and profile per organisation and month.
WITH {valid},
{silver},
{gold},
{overview}
SELECT * FROM overview
