-- uses: lead_rows
SELECT season, side,
    (row_number() OVER (
        PARTITION BY season, side ORDER BY if(side = 'best', -ws_per_dollar, ws_per_dollar), league_id, player
    ))::INT AS position,
    league_id, player, salary, ws, ws_per_dollar
FROM (SELECT *, unnest(['best', 'worst']) AS side FROM lead_rows WHERE salary > 0)
QUALIFY position <= 25
