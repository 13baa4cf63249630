-- uses: lead_rows
SELECT league_id, season, p.player, p.min, p.salary, p.ws, count(*) AS band_size,
    median(b.salary) AS median_salary, avg(b.ws) AS mean_ws, p.salary - median(b.salary) AS salary_gap
FROM lead_rows p JOIN lead_rows b USING (league_id, season)
WHERE b.min BETWEEN p.min - 3 AND p.min + 3
GROUP BY league_id, season, p.player, p.min, p.salary, p.ws
