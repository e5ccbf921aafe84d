-- Tickets opened per organisation, day and normalised severity.
WITH {tickets}
SELECT * FROM tickets
