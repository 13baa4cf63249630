-- uses: peer_standings, selections
SELECT league_id, season, player, delta, min,
    '$' || format('{:,}', round_even(salary, 0)::BIGINT) AS salary_label,
    round_even(vorp * 100, 0) / 100 AS vorp,
    round_even(ws * 100, 0) / 100 AS ws,
    round_even(bpm * 100, 0) / 100 AS bpm,
    round_even(per * 100, 0) / 100 AS per,
    round_even(vorp_per_dollar * 1e10, 0) / 1e10 AS vorp_per_dollar,
    round_even(ws_per_dollar * 1e10, 0) / 1e10 AS ws_per_dollar,
    local_value_rank || ' of ' || group_size AS group_rank_label,
    printf('Top %.1f%%', group_percentile) AS group_percentile_label,
    printf('Top %.1f%%', league_percentile) AS league_percentile_label
FROM peer_standings JOIN selections USING (league_id, season, player, delta)
