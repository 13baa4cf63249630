-- uses: clean_box_rows
WITH firsts AS (
    SELECT * FROM clean_box_rows
    WHERE mode IN ('per_game', 'per_36', 'per_100') AND player <> 'League Average'
    QUALIFY row_number() OVER (PARTITION BY league_id, season, player, mode ORDER BY row_id) = 1
), side_by_side AS (
    SELECT league_id, season, player,
        max(min) FILTER (mode = 'per_game') AS min,
        max(pts) FILTER (mode = 'per_game') AS pts_per_game,
        max(pts) FILTER (mode = 'per_36') AS pts_per_36,
        max(pts) FILTER (mode = 'per_100') AS pts_per_100
    FROM firsts GROUP BY league_id, season, player
)
SELECT *, if(min >= 10, pts_per_game * 36 / min, NULL) AS implied_pts_per_36,
    abs(implied_pts_per_36 - pts_per_36) <= 0.5 AS consistent
FROM side_by_side
