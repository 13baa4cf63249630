-- uses: clean_contract_rows, keyed_salaries
WITH stored AS (
    SELECT league_id, season, player, list(salary ORDER BY salary) AS old
    FROM (SELECT DISTINCT league_id, season, player, salary FROM keyed_salaries) GROUP BY ALL
), delivered AS (
    SELECT league_id, season, player, list(salary ORDER BY salary) AS new FROM clean_contract_rows GROUP BY ALL
)
SELECT league_id, season, player, unnest(new) AS salary,
    CASE WHEN old IS NULL THEN 'inserted' WHEN old IS NOT DISTINCT FROM new THEN 'confirmed' ELSE 'updated' END AS action
FROM delivered LEFT JOIN stored USING (league_id, season, player)
UNION ALL
SELECT league_id, season, player, salary, 'kept'
FROM keyed_salaries ANTI JOIN delivered USING (league_id, season, player)
