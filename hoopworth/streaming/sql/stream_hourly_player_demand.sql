WITH counts AS (
    SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start, league_id, season, player,
        count(DISTINCT request_id) AS n_requests
    FROM card_requests
    WHERE league_id IS NOT NULL AND season IS NOT NULL AND player IS NOT NULL
    GROUP BY ALL
)
SELECT hour_start,
    (row_number() OVER (PARTITION BY hour_start ORDER BY n_requests DESC, league_id, season, player))::INT AS position,
    league_id, season, player, n_requests
FROM counts
QUALIFY position <= 5
