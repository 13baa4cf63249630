-- uses: typed_raw_contracts
SELECT DISTINCT league_id, season, player, salary
FROM typed_raw_contracts
WHERE player NOT IN ('', 'Player') AND salary IS NOT NULL
