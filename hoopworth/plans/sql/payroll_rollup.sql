-- uses: lead_rows
SELECT CASE WHEN season IS NULL THEN 'total' WHEN league_id IS NULL THEN 'season'
            WHEN tier IS NULL THEN 'league' ELSE 'tier' END AS level,
    season, league_id, tier, count(*) AS n_players, sum(salary) AS payroll, sum(ws) AS ws, sum(vorp) AS vorp,
    if(sum(ws) > 0.001, sum(salary) / sum(ws), NULL) AS dollars_per_ws
FROM (SELECT *, CASE WHEN min < 20 THEN 'bench' WHEN min < 30 THEN 'rotation' ELSE 'starter' END AS tier FROM lead_rows)
GROUP BY ROLLUP (season, league_id, tier)
HAVING count(*) > 0
