-- uses: clean_advanced_rows, keyed_advanced
WITH old AS (
    SELECT league_id, season, player, count(*) AS old_rows, max(ws) AS old_ws,
        list_sort(list((player_id, bpm, vorp, per, ws))) AS old_content
    FROM keyed_advanced GROUP BY ALL
), new AS (
    SELECT league_id, season, player, count(*) AS new_rows, max(ws) AS new_ws,
        list_sort(list((player_id, bpm, vorp, per, ws))) AS new_content
    FROM clean_advanced_rows GROUP BY ALL
), compared AS (
    SELECT league_id, season, player,
        CASE WHEN old_rows IS NULL THEN 'added' WHEN new_rows IS NULL THEN 'removed' ELSE 'changed' END AS change,
        coalesce(old_rows, 0) AS old_rows, coalesce(new_rows, 0) AS new_rows, old_ws, new_ws
    FROM old FULL JOIN new USING (league_id, season, player)
    WHERE old_content IS DISTINCT FROM new_content
)
SELECT * FROM compared
SEMI JOIN stored_advanced USING (league_id, season)
SEMI JOIN raw_advanced USING (league_id, season)
