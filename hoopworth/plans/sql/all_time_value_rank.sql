-- uses: linked_contracts
WITH by_ratio AS (
    SELECT *,
        ((rank() OVER by_vorp + count(*) OVER by_vorp) // 2)::BIGINT AS all_time_vorp_rank,
        ((rank() OVER by_ws + count(*) OVER by_ws) // 2)::BIGINT AS all_time_ws_rank
    FROM linked_contracts
    WHERE min >= 10
    WINDOW by_vorp AS (ORDER BY vorp_per_dollar DESC),
        by_ws AS (ORDER BY ws_per_dollar DESC)
), ranked AS (
    SELECT *, ((rank() OVER by_sum + count(*) OVER by_sum) // 2)::BIGINT AS all_time_value_rank
    FROM by_ratio
    WINDOW by_sum AS (ORDER BY all_time_vorp_rank + all_time_ws_rank)
)
SELECT * EXCLUDE (player_id, vorp, bpm, per, ws), count(*) OVER () AS population FROM ranked
