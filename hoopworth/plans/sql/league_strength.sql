WITH RECURSIVE rated AS (
    SELECT * FROM stored_advanced WHERE isfinite(bpm) AND player_id <> ''
    QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY id) = 1
), moves AS (
    SELECT a.league_id AS old, b.league_id AS new, a.bpm - b.bpm AS fall
    FROM rated a JOIN rated b ON b.player_id = a.player_id AND b.season = a.season + 1 AND b.league_id <> a.league_id
), ends AS (
    SELECT new AS league_id, old AS other, fall FROM moves UNION ALL SELECT old, new, -fall FROM moves
), strengths AS (
    SELECT DISTINCT 0 AS step, league_id, 0::BIGINT AS n_moves, 0::DOUBLE AS strength FROM stored_advanced
    UNION ALL
    SELECT step + 1, e.league_id, count(*), sum(strength + fall) / (count(*) + 1)
    FROM ends e JOIN strengths s ON s.league_id = e.other
    WHERE step < 20
    GROUP BY step, e.league_id
)
SELECT league_id, arg_max(n_moves, step) AS n_moves, arg_max(strength, step) AS strength FROM strengths GROUP BY league_id
