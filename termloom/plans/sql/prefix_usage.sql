SELECT ['source_prefix', 'source', 'prefix', 'total'][grouping(source, spelling) + 1] AS grain,
    coalesce(source, '') AS source_name, coalesce(spelling, '') AS prefix, count(*) AS n_mappings,
    count(DISTINCT subject_label) AS n_labels, count(DISTINCT object_id) AS n_terms
FROM (SELECT *, source_name AS source, split_part(object_id, ':', 1) AS spelling FROM {{mappings}})
GROUP BY CUBE (source, spelling)
HAVING count(*) > 0
