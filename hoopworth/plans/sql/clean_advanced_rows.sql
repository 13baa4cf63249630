-- uses: typed_raw_advanced
SELECT row_id, league_id, season, player, player_id, bpm, vorp, per, ws
FROM typed_raw_advanced
WHERE player <> 'League Average'
QUALIFY is_total OR NOT bool_or(is_total) OVER (PARTITION BY league_id, season, player)
