-- uses: cell_numbers
WITH typed AS (
    SELECT row_id, league_id, season, mode, player,
        (SELECT number FROM cell_numbers WHERE cell = r.mp) AS mp,
        (SELECT number FROM cell_numbers WHERE cell = r.fg) AS fg,
        (SELECT number FROM cell_numbers WHERE cell = r.fga) AS fga,
        (SELECT number FROM cell_numbers WHERE cell = r.fg3) AS fg3,
        (SELECT number FROM cell_numbers WHERE cell = r.fg3a) AS fg3a,
        (SELECT number FROM cell_numbers WHERE cell = r.fg3_pct) AS fg3_pct,
        (SELECT number FROM cell_numbers WHERE cell = r.ft_pct) AS ft_pct,
        (SELECT number FROM cell_numbers WHERE cell = r.trb) AS trb,
        (SELECT number FROM cell_numbers WHERE cell = r.ast) AS ast,
        (SELECT number FROM cell_numbers WHERE cell = r.pts) AS pts,
        coalesce(regexp_matches(team, '[0-9]TM'), false) AS is_total
    FROM raw_box r
    WHERE player NOT IN ('', 'Player')
)
SELECT row_id, league_id, season, mode, player, mp AS min, pts, trb AS reb, ast, fg3_pct,
    (fg - fg3) / nullif(fga - fg3a, 0) AS fg2_pct, ft_pct
FROM typed
QUALIFY is_total OR NOT bool_or(is_total) OVER (PARTITION BY league_id, season, mode, player)
