-- uses: clean_advanced_rows, clean_contract_rows, clean_minutes_rows, keyed_names
WITH linked AS (
    SELECT league_id, season, a.player, player_id, salary, min, vorp, bpm, per, ws,
        vorp / salary AS vorp_per_dollar, ws / salary AS ws_per_dollar
    FROM (SELECT * FROM clean_advanced_rows JOIN keyed_names ON name = player) a
    JOIN (SELECT * FROM clean_contract_rows JOIN keyed_names ON name = player) USING (league_id, season, name_key)
    JOIN (SELECT * FROM clean_minutes_rows JOIN keyed_names ON name = player_name) USING (league_id, season, name_key)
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
SELECT * FROM ranked
