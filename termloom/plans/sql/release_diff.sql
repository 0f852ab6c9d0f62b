WITH fresh AS {{mappings}}, published AS (
    SELECT source_name, subject_label, coalesce(subject_category, '') AS subject_category,
        object_id,
        min([coalesce(mapping_date, ''), coalesce(author_label, '')]) AS cells
    FROM published_mappings
    WHERE source_name IN (SELECT source_name FROM fresh)
    GROUP BY ALL
)
SELECT source_name, subject_label, subject_category, object_id,
    CASE WHEN cells IS NULL THEN 'added' WHEN mapping_date IS NULL THEN 'removed'
        ELSE 'changed' END AS change,
    cells[2] AS old_author, cells[1] AS old_date, author_label AS new_author,
        mapping_date AS new_date
FROM published FULL JOIN fresh USING (source_name, subject_label, subject_category, object_id)
WHERE cells IS DISTINCT FROM [mapping_date, author_label]
