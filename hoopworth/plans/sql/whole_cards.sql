-- uses: advanced_card, box_card, contract_card
SELECT league_id, season, player, mode, headshot_url, per, bpm, vorp, ws,
    has_stats, min, pts, reb, ast, fg3_pct, fg2_pct, ft_pct,
    salary_label, vorp_per_dollar, ws_per_dollar, vorp_rank_label, ws_rank_label, overall_rank_label
FROM advanced_card
JOIN box_card USING (league_id, season, player)
JOIN contract_card USING (league_id, season, player)
