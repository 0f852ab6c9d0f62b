SELECT source_name, mapping_month, count(*) AS new_mappings,
    (sum(count(*)) OVER (PARTITION BY source_name ORDER BY mapping_month))::BIGINT
        AS total_mappings,
    count(DISTINCT object_id) FILTER (mapping_month = first_month) AS new_terms
FROM (
    SELECT *, mapping_date[:7] AS mapping_month,
        min(mapping_date[:7]) OVER (PARTITION BY source_name, object_id) AS first_month
    FROM {{mappings}}
    WHERE length(mapping_date) = 10 AND try_cast(mapping_date AS DATE)::VARCHAR = mapping_date
)
GROUP BY source_name, mapping_month
