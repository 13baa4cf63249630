-- uses: lead_rows
WITH requests AS (
    SELECT DISTINCT * REPLACE (coalesce(mode, 'per_game') AS mode, coalesce(delta, 3) AS delta) FROM card_requests
)
SELECT r.* EXCLUDE (player),
    CASE WHEN r.league_id IS NULL OR r.season IS NULL OR r.player IS NULL THEN 'incomplete'
         WHEN mode NOT IN ('per_game', 'per_36', 'per_100') THEN 'bad_mode'
         WHEN delta NOT BETWEEN 1 AND 10 THEN 'bad_delta'
         WHEN l.player IS NULL THEN 'unknown_player'
         ELSE 'ok' END AS status,
    if(status = 'ok', r.player, NULL) AS player
FROM requests r LEFT JOIN lead_rows l ON l.league_id = r.league_id AND l.season = r.season AND l.player = r.player
