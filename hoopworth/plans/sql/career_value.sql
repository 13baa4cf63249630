-- uses: player_metrics
WITH seasons AS (
    SELECT * FROM player_metrics WHERE player_id <> ''
    QUALIFY row_number() OVER (PARTITION BY league_id, season, player_id ORDER BY overall_value_rank, salary, vorp, ws) = 1
)
SELECT player_id, min(season) AS first_season, max(season) AS last_season,
    count(DISTINCT season) AS n_seasons, count(DISTINCT league_id) AS n_leagues,
    sum(salary) AS total_salary, sum(vorp) AS total_vorp, sum(ws) AS total_ws,
    sum(ws) / nullif(sum(salary), 0) AS ws_per_dollar, min(overall_value_rank) AS best_rank
FROM seasons
GROUP BY player_id
