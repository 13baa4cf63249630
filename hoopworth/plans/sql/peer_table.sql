-- uses: peer_groups, selections
WITH listed AS (
    SELECT *, row_number() OVER (
        PARTITION BY league_id, season, anchor, delta ORDER BY local_value_rank, player, salary, min, vorp, ws, bpm, per
    ) AS position
    FROM peer_groups
    JOIN (SELECT league_id, season, player AS anchor, delta FROM selections) USING (league_id, season, anchor, delta)
)
SELECT league_id, season, anchor, delta, position::INT AS position, player, player = anchor AS is_selected,
    round_even(min * 100, 0) / 100 AS min,
    '$' || format('{:,}', round_even(round_even(salary * 100, 0) / 100, 0)::BIGINT) AS salary_label,
    round_even(vorp * 100, 0) / 100 AS vorp,
    round_even(ws * 100, 0) / 100 AS ws,
    round_even(bpm * 100, 0) / 100 AS bpm,
    round_even(per * 100, 0) / 100 AS per,
    vorp_per_dollar, ws_per_dollar, local_value_rank
FROM listed
