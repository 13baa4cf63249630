-- uses: box_card
WITH figures AS (
    SELECT league_id, season, mode, unnest(['pts', 'reb', 'ast']) AS stat, player, unnest([pts, reb, ast]) AS stat_value
    FROM box_card
)
SELECT *, ((rank() OVER by_value + count(*) OVER by_value) // 2)::INT AS stat_rank
FROM figures
WHERE stat_value IS NOT NULL
WINDOW by_value AS (PARTITION BY league_id, season, mode, stat ORDER BY stat_value DESC)
QUALIFY stat_rank <= 5
