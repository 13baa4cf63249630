-- uses: keyed_advanced, keyed_salaries, keyed_minutes
SELECT 'stored_advanced' AS source, id, player, name_key FROM keyed_advanced
UNION ALL SELECT 'stored_salaries', id, player, name_key FROM keyed_salaries
UNION ALL SELECT 'stored_minutes', id, player, name_key FROM keyed_minutes
