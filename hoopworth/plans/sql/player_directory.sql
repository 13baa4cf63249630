-- uses: lead_rows
SELECT league_id, season, player, (row_number() OVER (PARTITION BY league_id, season ORDER BY player))::INT AS position
FROM lead_rows
