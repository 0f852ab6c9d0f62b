-- Each trimmed label with an ampersand, decoded piece by piece.
WITH labels AS (
    SELECT raw_label, count(*) AS occurrences
    FROM (
        SELECT property_value AS raw_label FROM {{cells}}
        UNION ALL
        SELECT unnest([reported_trait, term_label]) FROM {{trait_cells}}
    )
    WHERE contains(raw_label, '&')
    GROUP BY raw_label
), pieces AS (
    SELECT raw_label, occurrences, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, regexp_extract_all(raw_label, '&[^&]*|[^&]+') AS parts FROM labels)
), numbers AS (
    SELECT DISTINCT piece,
        regexp_extract(piece, '^&(#(?:[0-9]+|[xX][0-9a-fA-F]+);?)', 1) AS entity,
        coalesce(try_cast('0' || lower(trim(entity, '#;')) AS INTEGER), 0) AS code
    FROM pieces
    WHERE entity <> ''
), readings AS (
    SELECT piece, entity, CASE
        WHEN code = 0 OR code > 1114111 OR code BETWEEN 55296 AND 57343 THEN chr(65533)
        WHEN remapped.meaning IS NOT NULL THEN remapped.meaning
        WHEN code < 32 AND code NOT IN (9, 10, 12, 13) OR code = 127 THEN ''
        WHEN code BETWEEN 64976 AND 65007 OR code % 65536 >= 65534 THEN ''
        ELSE chr(code) END AS meaning
    FROM numbers LEFT JOIN {{remapped_numbers}} remapped(number, meaning) ON number::INTEGER = code
    UNION ALL
    SELECT piece, entity, meaning
    FROM (SELECT DISTINCT piece, unnest(range(2, 34)) AS width FROM pieces WHERE piece[1] = '&')
    JOIN {{named_entities}} named(entity, meaning) ON entity = substr(piece, 2, width)
), longest AS (
    SELECT piece, arg_max(meaning || substr(piece, length(entity) + 2), length(entity)) AS reading
    FROM readings
    GROUP BY piece
)
SELECT raw_label, string_agg(coalesce(reading, piece), '' ORDER BY place) AS label, occurrences
FROM pieces LEFT JOIN longest USING (piece)
GROUP BY raw_label, occurrences
