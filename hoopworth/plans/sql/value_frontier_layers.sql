-- A row's layer is the length of the longest chain of ever better rows that starts at it.
-- uses: lead_rows
WITH RECURSIVE paid AS (
    SELECT league_id, season, player, salary, ws FROM lead_rows WHERE salary > 0
), chains AS (
    SELECT *, 1 AS depth FROM paid
    UNION
    SELECT worse.*, depth + 1
    FROM chains better JOIN paid worse ON worse.league_id = better.league_id AND worse.season = better.season
    WHERE better.salary <= worse.salary AND better.ws >= worse.ws
        AND (better.salary < worse.salary OR better.ws > worse.ws) AND depth <= 5
)
SELECT league_id, season, player, salary, ws, max(depth) AS layer FROM chains GROUP BY ALL HAVING max(depth) <= 5
