-- uses: peer_standings
SELECT league_id, season, player, delta, group_size, local_value_rank, group_percentile FROM peer_standings
