WITH l AS (SELECT coalesce(legislation, 'Unknown') AS legislation, coalesce(outcome, 'Unknown') AS outcome FROM fct_stop_and_search)
SELECT a.legislation, b.outcome, (SELECT count(*) FROM l WHERE l.legislation = a.legislation AND l.outcome = b.outcome) AS searches
FROM (SELECT DISTINCT legislation FROM l) a, (SELECT DISTINCT outcome FROM l) b
