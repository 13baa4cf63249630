-- uses: linked_contracts
WITH by_ratio AS (
    SELECT *,
        ((rank() OVER by_vorp + count(*) OVER by_vorp) // 2)::INT AS vorp_per_dollar_rank,
        ((rank() OVER by_ws + count(*) OVER by_ws) // 2)::INT AS ws_per_dollar_rank
    FROM (SELECT *, unnest([0, 5, 10, 15, 20, 25]) AS threshold FROM linked_contracts)
    WHERE min >= threshold
    WINDOW by_vorp AS (PARTITION BY threshold, league_id, season ORDER BY vorp_per_dollar DESC),
        by_ws AS (PARTITION BY threshold, league_id, season ORDER BY ws_per_dollar DESC)
), ranked AS (
    SELECT *, ((rank() OVER by_sum + count(*) OVER by_sum) // 2)::INT AS overall_value_rank
    FROM by_ratio
    WINDOW by_sum AS (PARTITION BY threshold, league_id, season ORDER BY vorp_per_dollar_rank + ws_per_dollar_rank)
)
SELECT threshold, league_id, season, player, min(overall_value_rank) AS best_rank,
    (sum(count(*)) OVER (PARTITION BY threshold, league_id, season))::BIGINT AS league_size
FROM ranked
GROUP BY threshold, league_id, season, player
