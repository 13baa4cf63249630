-- uses: keyed_advanced, keyed_salaries, keyed_minutes
SELECT league_id, season,
    count(DISTINCT a.id) AS advanced_rows,
    count(DISTINCT (a.id, s.id)) FILTER (s.id IS NOT NULL) AS with_salary,
    count(m.id) FILTER (s.id IS NOT NULL) AS with_minutes,
    count(s.id) FILTER (min >= 10) AS qualified,
    count(*) FILTER (min >= 10 AND salary <> 0 AND vorp + ws IS NOT NULL) AS ranked,
    count(DISTINCT a.player) FILTER (min >= 10 AND salary <> 0 AND vorp + ws IS NOT NULL) AS ranked_players
FROM keyed_advanced a
LEFT JOIN keyed_salaries s USING (league_id, season, name_key)
LEFT JOIN keyed_minutes m USING (league_id, season, name_key)
GROUP BY ALL
