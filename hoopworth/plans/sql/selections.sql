SELECT DISTINCT league_id, season, player, coalesce(delta, 3) AS delta FROM card_requests
