-- uses: keyed_names
SELECT id, league_id, season, name_key, player, player_id,
    if(isfinite(bpm), bpm, NULL) AS bpm, if(isfinite(vorp), vorp, NULL) AS vorp,
    if(isfinite(per), per, NULL) AS per, if(isfinite(ws), ws, NULL) AS ws
FROM stored_advanced JOIN keyed_names ON name = player
