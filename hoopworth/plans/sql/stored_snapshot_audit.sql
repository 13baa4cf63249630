WITH stored AS (
    SELECT league_id, season, 'advanced_stats' AS load_name, player, updated_at FROM stored_advanced
    UNION ALL SELECT league_id, season, 'salaries', player, updated_at FROM stored_salaries
    UNION ALL SELECT league_id, season, 'minutes', player_name, updated_at FROM stored_minutes
    UNION ALL SELECT league_id, season, if(mode LIKE 'per%', mode, NULL), player, updated_at FROM stored_box
), names AS (
    SELECT league_id, season, load_name, count(*) AS n, max(updated_at) AS updated_at
    FROM stored GROUP BY league_id, season, load_name, player
), expected AS (
    SELECT league_id, season,
        unnest(['advanced_stats', 'salaries', 'minutes', 'per_game', 'per_36', 'per_100']) AS load_name
    FROM (SELECT DISTINCT league_id, season FROM stored)
), loads AS (
    SELECT league_id, season, load_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
        count(*) FILTER (n > 1) AS n_repeated_names, max(updated_at) AS loaded_at
    FROM expected LEFT JOIN names USING (league_id, season, load_name)
    GROUP BY ALL
)
SELECT *,
    CASE WHEN n_rows = 0 THEN 'empty'
         WHEN loaded_at IS NULL THEN 'undated'
         WHEN floor(epoch(loaded_at) / 86400)
            < floor(epoch(max(loaded_at) OVER (PARTITION BY league_id, season)) / 86400) THEN 'stale'
         ELSE 'ok' END AS status
FROM loads
