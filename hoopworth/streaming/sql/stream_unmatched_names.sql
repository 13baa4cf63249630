-- uses: clean_contract_rows, keyed_names
SELECT league_id, season, name_key, count(*) AS n_rows, min(row_id) AS first_row_id
FROM (SELECT * FROM raw_advanced JOIN keyed_names ON name = player WHERE player <> 'League Average')
ANTI JOIN (SELECT * FROM clean_contract_rows JOIN keyed_names ON name = player) USING (league_id, season, name_key)
GROUP BY ALL
