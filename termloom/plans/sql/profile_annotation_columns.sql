SELECT source_name, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_null,
    count(*) FILTER (trimmed = '') AS n_blank,
    count(*) FILTER (trimmed NOT IN ('', cell)) AS n_padded,
    count(DISTINCT nullif(trimmed, '')) AS n_distinct, coalesce(max(length(cell)), 0) AS max_length
FROM (
    SELECT *, trim(cell, {{white_space}}) AS trimmed
    FROM annotations UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        study, bioentity, property_type, property_value, semantic_tag, annotator, annotation_date))
)
GROUP BY source_name, column_name
