-- uses: keyed_names
SELECT id, league_id, season, name_key, player, if(isfinite(salary), salary, NULL) AS salary
FROM stored_salaries JOIN keyed_names ON name = player
