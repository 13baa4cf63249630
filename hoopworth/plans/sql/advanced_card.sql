-- uses: lead_rows
SELECT league_id, season, player,
    'https://img.courtledger.example/headshots/' || player_id || '.jpg' AS headshot_url,
    round_even(per * 100, 0) / 100 AS per,
    round_even(bpm * 100, 0) / 100 AS bpm,
    round_even(vorp * 100, 0) / 100 AS vorp,
    round_even(ws * 100, 0) / 100 AS ws
FROM lead_rows
