-- uses: keyed_advanced, keyed_salaries, keyed_minutes
WITH stats AS (
    SELECT league_id, season, name_key, bool_or(vorp + ws IS NOT NULL) AS rated FROM keyed_advanced GROUP BY ALL
), played AS (
    SELECT league_id, season, name_key, bool_or(coalesce(min >= 10, false)) AS qualified FROM keyed_minutes GROUP BY ALL
)
SELECT league_id, season,
    CASE WHEN coalesce(salary, 0) = 0 THEN 'no_salary'
         WHEN rated IS NULL THEN 'no_stats'
         WHEN qualified IS NULL THEN 'no_minutes'
         WHEN NOT qualified THEN 'not_qualified'
         WHEN NOT rated THEN 'no_ratio'
         ELSE 'ranked' END AS outcome,
    count(*) AS n_contracts, coalesce(sum(salary), 0) AS payroll
FROM keyed_salaries
LEFT JOIN stats USING (league_id, season, name_key)
LEFT JOIN played USING (league_id, season, name_key)
GROUP BY ALL
