-- uses: player_metrics
SELECT league_id, season,
    (row_number() OVER (league ORDER BY overall_value_rank, player, salary, min, player_id))::INT AS position,
    player, player_id, salary, min, overall_value_rank,
    count(*) OVER league AS league_size,
    printf('%.1f', (1 - (overall_value_rank - 1) / league_size::DOUBLE) * 100)::DOUBLE AS league_percentile
FROM player_metrics
WINDOW league AS (PARTITION BY league_id, season)
