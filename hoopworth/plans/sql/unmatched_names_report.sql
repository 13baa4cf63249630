-- uses: keyed_advanced, keyed_salaries, keyed_minutes
WITH unmatched AS (
    SELECT DISTINCT league_id, season, 'salaries' AS missing_from, name_key
    FROM keyed_advanced ANTI JOIN keyed_salaries USING (league_id, season, name_key)
    UNION ALL
    SELECT DISTINCT league_id, season, 'minutes', name_key
    FROM keyed_advanced ANTI JOIN keyed_minutes USING (league_id, season, name_key)
), expected AS (
    SELECT league_id, season, unnest(['salaries', 'minutes']) AS missing_from
    FROM (SELECT DISTINCT league_id, season FROM stored_advanced)
)
SELECT league_id, season, missing_from, count(name_key) AS n_unmatched,
    coalesce(list(name_key ORDER BY name_key) FILTER (name_key IS NOT NULL), [])[:20] AS first_keys
FROM expected LEFT JOIN unmatched USING (league_id, season, missing_from)
GROUP BY ALL
