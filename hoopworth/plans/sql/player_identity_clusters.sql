-- uses: keyed_advanced
WITH RECURSIVE identified AS (
    SELECT * FROM keyed_advanced WHERE player_id <> ''
), joins AS (
    SELECT DISTINCT a.player_id AS one, b.player_id AS other
    FROM identified a JOIN identified b USING (league_id, name_key)
    WHERE name_key <> '' AND abs(a.season - b.season) = 1
), reach AS (
    SELECT player_id, player_id AS reached FROM identified
    UNION
    SELECT player_id, other FROM reach JOIN joins ON one = reached
)
SELECT player_id, min(reached) AS cluster_id, count(DISTINCT reached) AS cluster_size FROM reach GROUP BY player_id
