-- uses: checked_requests, advanced_card, box_card, contract_card, peer_card
SELECT request_id, mode, delta, status, headshot_url, has_stats, pts, reb, ast, c.salary_label, overall_rank_label,
    group_rank_label, group_percentile_label, league_percentile_label
FROM checked_requests
LEFT JOIN advanced_card USING (league_id, season, player)
LEFT JOIN contract_card c USING (league_id, season, player)
LEFT JOIN box_card USING (league_id, season, player, mode)
LEFT JOIN peer_card USING (league_id, season, player, delta)
