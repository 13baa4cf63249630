-- uses: keyed_advanced, keyed_salaries, keyed_minutes
SELECT league_id, season, name_key,
    count(DISTINCT a.id) AS advanced_rows, count(DISTINCT s.id) AS salary_rows, count(DISTINCT m.id) AS minutes_rows,
    count(*) AS linked_rows,
    len(list_distinct(flatten(list([a.player, s.player, m.player])))) AS n_spellings,
    count(DISTINCT player_id) FILTER (player_id <> '') AS n_player_ids
FROM keyed_advanced a
JOIN keyed_salaries s USING (league_id, season, name_key)
JOIN keyed_minutes m USING (league_id, season, name_key)
GROUP BY ALL
HAVING count(*) > 1
