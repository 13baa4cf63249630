-- uses: lead_rows
SELECT league_id, season, p.player,
    (row_number() OVER (PARTITION BY league_id, season, p.player ORDER BY a.salary, a.ws DESC, a.player))::INT AS position,
    a.player AS alternative, a.salary AS alternative_salary, a.ws AS alternative_ws, p.salary - a.salary AS saving
FROM lead_rows p JOIN lead_rows a USING (league_id, season)
WHERE a.min BETWEEN p.min - 3 AND p.min + 3 AND a.ws >= p.ws AND a.salary < p.salary AND a.salary > 0
QUALIFY position <= 3
