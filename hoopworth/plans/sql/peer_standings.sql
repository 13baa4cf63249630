-- uses: peer_groups
WITH standings AS (
    SELECT league_id, season, anchor AS player, delta, count(*) AS group_size,
        max(local_vorp_rank) FILTER (like_lead) AS local_vorp_rank,
        max(local_ws_rank) FILTER (like_lead) AS local_ws_rank,
        max(local_value_rank) FILTER (like_lead) AS local_value_rank
    FROM peer_groups
    GROUP BY league_id, season, anchor, delta
)
SELECT *,
    printf('%.1f', (1 - (local_value_rank - 1) / group_size::DOUBLE) * 100)::DOUBLE AS group_percentile,
    printf('%.1f', (1 - (overall_value_rank - 1) / league_size::DOUBLE) * 100)::DOUBLE AS league_percentile
FROM lead_rows JOIN standings USING (league_id, season, player)
