-- The number that each readable raw cell stands for.
WITH cells AS (
    SELECT unnest([bpm, vorp, per, ws]) AS cell FROM raw_advanced
    UNION SELECT unnest([mp, fg, fga, fg3, fg3a, fg3_pct, ft_pct, trb, ast, pts]) FROM raw_box
    UNION SELECT regexp_replace(salary, '[$,]', '', 'g') FROM raw_contracts
)
SELECT cell, try_cast(cell AS DOUBLE) AS number
FROM cells
WHERE regexp_full_match(cell, '[[:space:]]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[[:space:]]*')
    AND isfinite(try_cast(cell AS DOUBLE))
