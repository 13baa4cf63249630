-- uses: cell_numbers
SELECT row_id, league_id, season, player, player_id, team,
    (SELECT number FROM cell_numbers WHERE cell = r.bpm) AS bpm,
    (SELECT number FROM cell_numbers WHERE cell = r.vorp) AS vorp,
    (SELECT number FROM cell_numbers WHERE cell = r.per) AS per,
    (SELECT number FROM cell_numbers WHERE cell = r.ws) AS ws,
    coalesce(regexp_matches(team, '[0-9]TM'), false) AS is_total
FROM raw_advanced r
