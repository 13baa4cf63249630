-- uses: cell_numbers
SELECT row_id, league_id, season, player, team, number AS salary
FROM raw_contracts LEFT JOIN cell_numbers ON cell = regexp_replace(salary, '[$,]', '', 'g')
