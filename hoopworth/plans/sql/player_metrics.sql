-- uses: linked_contracts
WITH by_ratio AS (
    SELECT *,
        ((rank() OVER by_vorp + count(*) OVER by_vorp) // 2)::INT AS vorp_per_dollar_rank,
        ((rank() OVER by_ws + count(*) OVER by_ws) // 2)::INT AS ws_per_dollar_rank
    FROM linked_contracts
    WHERE min >= 10
    WINDOW by_vorp AS (PARTITION BY league_id, season ORDER BY vorp_per_dollar DESC),
        by_ws AS (PARTITION BY league_id, season ORDER BY ws_per_dollar DESC)
), ranked AS (
    SELECT *, ((rank() OVER by_sum + count(*) OVER by_sum) // 2)::INT AS overall_value_rank
    FROM by_ratio
    WINDOW by_sum AS (PARTITION BY league_id, season ORDER BY vorp_per_dollar_rank + ws_per_dollar_rank)
)
SELECT * FROM ranked
