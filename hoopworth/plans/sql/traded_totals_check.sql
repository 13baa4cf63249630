-- uses: typed_raw_advanced
SELECT t.row_id, t.league_id, t.season, t.player,
    regexp_extract(t.team, '([0-9])TM', 1)::INT AS stated_clubs,
    count(c.row_id) AS club_rows, t.ws AS total_ws, sum(c.ws) AS clubs_ws,
    CASE WHEN club_rows <> stated_clubs THEN 'count_differs'
         WHEN t.ws IS NULL OR count(c.ws) < club_rows THEN 'unreadable'
         WHEN abs(t.ws - clubs_ws) > 0.25 THEN 'sum_differs'
         ELSE 'ok' END AS status
FROM typed_raw_advanced t
LEFT JOIN typed_raw_advanced c
    ON c.league_id = t.league_id AND c.season = t.season AND c.player = t.player AND NOT c.is_total
WHERE t.is_total AND t.player <> ''
GROUP BY t.row_id, t.league_id, t.season, t.player, t.team, t.ws
