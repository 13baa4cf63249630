-- uses: clean_box_rows
SELECT row_id, league_id, season, player AS player_name, min
FROM clean_box_rows
WHERE mode = 'per_game' AND min IS NOT NULL
