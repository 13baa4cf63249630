-- The name key of every name in the input tables. DuckDB has no NFKD, so full-width letters
-- and the other compatibility characters that occur in names are replaced explicitly.
WITH names AS (
    SELECT player AS name FROM stored_advanced
    UNION SELECT player FROM stored_salaries
    UNION SELECT player_name FROM stored_minutes
    UNION SELECT player FROM raw_advanced
    UNION SELECT player FROM raw_contracts
    UNION SELECT player FROM raw_box
    UNION SELECT stats_name FROM match_reviews
    UNION SELECT contract_name FROM match_reviews
), narrow AS (
    SELECT name, translate(name,
        array_to_string([chr((code + 65248)::INT) FOR code IN range(33, 127)], ''),
        array_to_string([chr(code::INT) FOR code IN range(33, 127)], '')) AS text
    FROM names
), compatible AS (
    SELECT name, replace(replace(replace(replace(replace(text,
        chr(160), ' '), 'Ⅱ', 'II'), 'Ⅲ', 'III'), 'Ⅳ', 'IV'), 'ﬁ', 'fi') AS text
    FROM narrow
), folded AS (
    SELECT name, regexp_replace(regexp_replace(strip_accents(text), '[^[:ascii:]]', '', 'g'),
        '^[[:space:]]+|[[:space:]]+$', '', 'g') AS text
    FROM compatible
)
SELECT name, lower(regexp_replace(text, '[[:space:]]+(Jr\.?|Sr\.?|II|III|IV)$', '')) AS name_key
FROM folded
