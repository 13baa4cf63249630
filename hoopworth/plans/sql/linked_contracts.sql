-- Every combination that has ratios, whatever its minutes.
-- uses: keyed_advanced, keyed_salaries, keyed_minutes
SELECT league_id, season, a.player, player_id, salary, min, vorp, bpm, per, ws,
    vorp / salary AS vorp_per_dollar, ws / salary AS ws_per_dollar
FROM keyed_advanced a
JOIN keyed_salaries USING (league_id, season, name_key)
JOIN keyed_minutes USING (league_id, season, name_key)
WHERE vorp IS NOT NULL AND ws IS NOT NULL AND salary <> 0
