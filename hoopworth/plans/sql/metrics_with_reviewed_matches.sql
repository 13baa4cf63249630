-- uses: keyed_advanced, keyed_salaries, keyed_minutes
WITH confirmed AS (
    SELECT league_id, season, stats.name_key, contract.name_key AS contract_key
    FROM match_reviews
    JOIN keyed_names stats ON stats.name = stats_name
    JOIN keyed_names contract ON contract.name = contract_name
    WHERE same_player IS NOT NULL
    GROUP BY ALL
    HAVING arg_max(same_player, review_id)
), routed AS (
    SELECT *, name_key AS contract_key, false AS by_review FROM keyed_advanced
    UNION ALL BY NAME
    SELECT *, true AS by_review
    FROM keyed_advanced
    ANTI JOIN keyed_salaries USING (league_id, season, name_key)
    JOIN confirmed USING (league_id, season, name_key)
), linked AS (
    SELECT a.league_id, a.season, a.player, player_id, salary, min, vorp, bpm, per, ws,
        vorp / salary AS vorp_per_dollar, ws / salary AS ws_per_dollar, by_review
    FROM routed a
    JOIN keyed_minutes USING (league_id, season, name_key)
    JOIN keyed_salaries s ON s.league_id = a.league_id AND s.season = a.season AND s.name_key = a.contract_key
    WHERE min >= 10 AND vorp IS NOT NULL AND ws IS NOT NULL AND salary <> 0
), by_ratio AS (
    SELECT *,
        ((rank() OVER by_vorp + count(*) OVER by_vorp) // 2)::INT AS vorp_per_dollar_rank,
        ((rank() OVER by_ws + count(*) OVER by_ws) // 2)::INT AS ws_per_dollar_rank
    FROM linked
    WINDOW by_vorp AS (PARTITION BY league_id, season ORDER BY vorp_per_dollar DESC),
        by_ws AS (PARTITION BY league_id, season ORDER BY ws_per_dollar DESC)
), ranked AS (
    SELECT *, ((rank() OVER by_sum + count(*) OVER by_sum) // 2)::INT AS overall_value_rank
    FROM by_ratio
    WINDOW by_sum AS (PARTITION BY league_id, season ORDER BY vorp_per_dollar_rank + ws_per_dollar_rank)
)
SELECT * EXCLUDE (by_review), by_review FROM ranked
