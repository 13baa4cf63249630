-- uses: whole_cards, player_directory
WITH visits AS (
    SELECT league_id, season, player
    FROM card_requests JOIN player_directory USING (league_id, season, player)
    GROUP BY league_id, season, player
    QUALIFY row_number() OVER (PARTITION BY season ORDER BY count(DISTINCT request_id) DESC, league_id, player) = 1
)
SELECT * FROM whole_cards SEMI JOIN visits USING (league_id, season, player)
