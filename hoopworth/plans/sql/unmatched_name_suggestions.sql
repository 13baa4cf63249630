-- uses: keyed_advanced, keyed_salaries
WITH unmatched AS (
    SELECT league_id, season, name_key FROM keyed_advanced WHERE name_key <> ''
    EXCEPT SELECT league_id, season, name_key FROM keyed_salaries
), unclaimed AS (
    SELECT league_id, season, name_key FROM keyed_salaries WHERE name_key <> ''
    EXCEPT SELECT league_id, season, name_key FROM keyed_advanced
)
SELECT u.league_id, u.season, u.name_key,
    first(c.name_key ORDER BY levenshtein(u.name_key, c.name_key), c.name_key) AS suggested_key,
    min(levenshtein(u.name_key, c.name_key))::INT AS distance,
    count(c.name_key) AS n_candidates
FROM unmatched u
LEFT JOIN unclaimed c ON c.league_id = u.league_id AND c.season = u.season AND levenshtein(u.name_key, c.name_key) <= 2
GROUP BY ALL
