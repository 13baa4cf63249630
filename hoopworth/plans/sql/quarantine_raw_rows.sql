-- uses: clean_advanced_rows, typed_raw_contracts, clean_box_rows
SELECT 'raw_advanced' AS source, row_id, league_id, season, player,
    CASE WHEN player IS NULL THEN 'no_name'
         WHEN player = 'League Average' THEN 'summary_row'
         ELSE 'covered_by_total' END AS reason
FROM raw_advanced ANTI JOIN clean_advanced_rows USING (row_id)
UNION ALL
SELECT 'raw_box', row_id, league_id, season, player,
    CASE WHEN coalesce(player, '') = '' THEN 'no_name'
         WHEN player = 'Player' THEN 'header_row'
         ELSE 'covered_by_total' END
FROM raw_box ANTI JOIN clean_box_rows USING (row_id)
UNION ALL
SELECT 'raw_contracts', row_id, league_id, season, player,
    CASE WHEN coalesce(player, '') = '' THEN 'no_name'
         WHEN player = 'Player' THEN 'header_row'
         WHEN salary IS NULL THEN 'no_salary'
         WHEN row_id > min(row_id) OVER (PARTITION BY league_id, season, player, salary) THEN 'repeat' END AS reason
FROM typed_raw_contracts
QUALIFY reason IS NOT NULL
