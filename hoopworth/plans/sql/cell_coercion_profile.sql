-- uses: cell_numbers
WITH cells AS (
    SELECT 'raw_advanced' AS source, season, unnest(['bpm', 'vorp', 'per', 'ws']) AS column_name,
        unnest([bpm, vorp, per, ws]) AS text
    FROM raw_advanced
    UNION ALL
    SELECT 'raw_contracts', season, 'salary', salary FROM raw_contracts
    UNION ALL
    SELECT 'raw_box', season, unnest(['mp', 'fg', 'fga', 'fg3', 'fg3a', 'fg3_pct', 'ft_pct', 'trb', 'ast', 'pts']),
        unnest([mp, fg, fga, fg3, fg3a, fg3_pct, ft_pct, trb, ast, pts])
    FROM raw_box
)
SELECT source, column_name, season,
    count(*) FILTER (regexp_full_match(coalesce(text, ''), '[[:space:]]*')) AS n_blank,
    count(number) AS n_number,
    count(*) - n_blank - n_number AS n_unreadable,
    min(number) AS lowest, max(number) AS highest
FROM cells LEFT JOIN cell_numbers ON cell = if(column_name = 'salary', regexp_replace(text, '[$,]', '', 'g'), text)
GROUP BY source, column_name, season
