-- Every player's ranked peer group for every band width, pair by pair.
-- uses: lead_rows
WITH members AS (
    SELECT m.*, a.player AS anchor, delta,
        m.player = a.player AND m.vorp_per_dollar = a.vorp_per_dollar AND m.ws_per_dollar = a.ws_per_dollar AS like_lead
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7, 8, 9, 10]) AS delta FROM lead_rows) a
    JOIN player_metrics m USING (league_id, season)
    WHERE m.player = a.player OR m.min BETWEEN a.min - delta AND a.min + delta
), by_ratio AS (
    SELECT *,
        ((rank() OVER by_vorp + count(*) OVER by_vorp) // 2)::INT AS local_vorp_rank,
        ((rank() OVER by_ws + count(*) OVER by_ws) // 2)::INT AS local_ws_rank
    FROM members
    WINDOW by_vorp AS (PARTITION BY league_id, season, anchor, delta ORDER BY vorp_per_dollar DESC),
        by_ws AS (PARTITION BY league_id, season, anchor, delta ORDER BY ws_per_dollar DESC)
), ranked AS (
    SELECT *, ((rank() OVER by_sum + count(*) OVER by_sum) // 2)::INT AS local_value_rank
    FROM by_ratio
    WINDOW by_sum AS (PARTITION BY league_id, season, anchor, delta ORDER BY local_vorp_rank + local_ws_rank)
)
SELECT * FROM ranked
