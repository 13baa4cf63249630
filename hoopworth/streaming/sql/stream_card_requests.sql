-- uses: checked_requests, box_card, contract_card
SELECT request_id, requested_at, status, salary_label, overall_rank_label, has_stats, pts, reb, ast
FROM checked_requests
LEFT JOIN contract_card USING (league_id, season, player)
LEFT JOIN box_card USING (league_id, season, player, mode)
