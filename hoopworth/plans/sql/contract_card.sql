-- uses: lead_rows
SELECT league_id, season, player,
    '$' || format('{:,}', round_even(salary, 0)::BIGINT) AS salary_label,
    round_even(vorp_per_dollar * 1e10, 0) / 1e10 AS vorp_per_dollar,
    round_even(ws_per_dollar * 1e10, 0) / 1e10 AS ws_per_dollar,
    vorp_per_dollar_rank || ' of ' || league_size AS vorp_rank_label,
    ws_per_dollar_rank || ' of ' || league_size AS ws_rank_label,
    overall_value_rank || ' of ' || league_size AS overall_rank_label
FROM lead_rows
