-- uses: typed_raw_advanced, typed_raw_contracts
WITH entries AS (
    SELECT DISTINCT league_id, season, team, player, salary FROM typed_raw_contracts WHERE salary IS NOT NULL
    UNION ALL BY NAME
    SELECT league_id, season, team, player, row_id, ws, vorp FROM typed_raw_advanced
)
SELECT league_id, season, team, count(salary) AS n_contracts, count(row_id) AS n_stints,
    sum(salary) AS payroll, sum(ws) AS ws, sum(vorp) AS vorp, sum(ws) / nullif(sum(salary), 0) AS ws_per_dollar
FROM entries
WHERE player NOT IN ('', 'Player', 'League Average') AND team NOT IN ('', 'TOT') AND NOT regexp_matches(team, '[0-9]TM')
GROUP BY league_id, season, team
