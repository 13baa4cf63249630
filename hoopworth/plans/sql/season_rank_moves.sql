-- uses: player_metrics
WITH seasons AS (
    SELECT league_id, season, player_id, player, salary, overall_value_rank
    FROM player_metrics WHERE player_id <> ''
    QUALIFY row_number() OVER (PARTITION BY league_id, season, player_id ORDER BY overall_value_rank, salary, player) = 1
)
SELECT s.*, p.overall_value_rank AS previous_rank, p.salary AS previous_salary,
    p.overall_value_rank - s.overall_value_rank AS places_gained
FROM seasons s LEFT JOIN seasons p ON p.league_id = s.league_id AND p.player_id = s.player_id AND p.season = s.season - 1
