SELECT source_name, annotation_date AS raw_date, mapping_date, day IS NOT NULL AS parsed,
    count(*) AS occurrences
FROM {{dated}}
GROUP BY ALL
