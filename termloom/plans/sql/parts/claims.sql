-- Who publishes which term for which trimmed lower-case label.
SELECT DISTINCT source_name, lower(trim(subject_label, {{white_space}})) AS label, object_id
FROM published_mappings
WHERE label <> ''
