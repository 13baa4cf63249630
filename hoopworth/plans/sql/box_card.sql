-- uses: lead_rows, finite_box
WITH lines AS (
    SELECT *, true AS found FROM finite_box
    QUALIFY row_number() OVER (
        PARTITION BY league_id, season, player, mode ORDER BY min, pts, reb, ast, fg3_pct, fg2_pct, ft_pct
    ) = 1
)
SELECT league_id, season, player, mode, found IS NOT NULL AS has_stats,
    if(mode = 'per_game', round_even(min * 1000, 0) / 1000, NULL) AS min,
    round_even(pts * 1000, 0) / 1000 AS pts,
    round_even(reb * 1000, 0) / 1000 AS reb,
    round_even(ast * 1000, 0) / 1000 AS ast,
    round_even(fg3_pct * 1000, 0) / 1000 AS fg3_pct,
    round_even(fg2_pct * 1000, 0) / 1000 AS fg2_pct,
    round_even(ft_pct * 1000, 0) / 1000 AS ft_pct
FROM (SELECT league_id, season, player, unnest(['per_game', 'per_36', 'per_100']) AS mode FROM lead_rows)
LEFT JOIN lines USING (league_id, season, player, mode)
