WITH candidates AS (
    SELECT label, object_id, list(source_name) AS sources FROM {{claims}} GROUP BY label, object_id
)
SELECT record_id, source_name, label, object_id,
    CASE WHEN object_id IS NULL THEN 'none'
        WHEN list_contains(sources, source_name) THEN 'own_source'
            ELSE 'other_source' END AS matched_in
FROM {{untagged}} LEFT JOIN candidates USING (label)
QUALIFY row_number() OVER (
    PARTITION BY record_id
        ORDER BY list_contains(sources, source_name) DESC, len(sources) DESC, object_id) = 1
