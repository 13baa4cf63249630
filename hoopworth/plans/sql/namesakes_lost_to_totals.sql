-- uses: typed_raw_advanced
WITH named AS (
    SELECT * FROM typed_raw_advanced WHERE player <> '' AND player_id <> ''
), totals AS (
    SELECT league_id, season, player, list(player_id) AS ids, min(player_id) AS kept_player_id
    FROM named WHERE is_total GROUP BY ALL
)
SELECT league_id, season, player, player_id, count(*) AS rows_lost, kept_player_id
FROM named JOIN totals USING (league_id, season, player)
WHERE NOT list_contains(ids, player_id)
GROUP BY ALL
