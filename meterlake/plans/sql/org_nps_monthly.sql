-- Net promoter score per organisation and month from valid answers.
WITH {nps}
SELECT * FROM nps
