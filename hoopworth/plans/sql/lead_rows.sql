-- uses: player_metrics
SELECT *, count(*) OVER (PARTITION BY league_id, season) AS league_size
FROM player_metrics
QUALIFY row_number() OVER (
    PARTITION BY league_id, season, player ORDER BY overall_value_rank, salary, min, player_id, vorp, ws, bpm, per
) = 1
