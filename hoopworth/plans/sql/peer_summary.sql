-- uses: peer_standings
SELECT league_id, season, player, min, overall_value_rank, group_size,
    local_vorp_rank, local_ws_rank, local_value_rank, group_percentile, league_percentile
FROM peer_standings
WHERE delta = 3
