SELECT source_name, input_rows, complete_rows, coalesce(parsed, 0) AS parsed_rows,
    coalesce(resolved, 0) AS resolved_rows, coalesce(parsed - resolved, 0) AS unresolved_rows,
    coalesce(merged, 0) AS mappings
FROM (
    SELECT source_name, count(*) AS input_rows,
        count(*) FILTER (property_value <> '' AND semantic_tag <> '') AS complete_rows
    FROM {{cells}}
    GROUP BY source_name
) LEFT JOIN (
    SELECT source_name, count(*) AS parsed, count(object_id) AS resolved,
        count(DISTINCT (subject_label, subject_category, object_id))
            FILTER (object_id IS NOT NULL) AS merged
    FROM {{parsed}}
    GROUP BY source_name
) USING (source_name)
