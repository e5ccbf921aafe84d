-- Monthly revenue, credits, taxes, net and billed amounts per organisation.
WITH {revenue}
SELECT * FROM revenue
