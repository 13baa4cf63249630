-- uses: keyed_names
SELECT id, league_id, season, name_key, player_name AS player, if(isfinite(min), min, NULL) AS min
FROM stored_minutes JOIN keyed_names ON name = player_name
