-- uses: clean_box_rows, finite_box
SELECT * EXCLUDE (row_id), true AS refreshed FROM clean_box_rows
UNION ALL
SELECT *, false FROM finite_box ANTI JOIN raw_box USING (league_id, season, mode)
