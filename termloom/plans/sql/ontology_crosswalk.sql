WITH links AS (
    SELECT *, lower(split_part(object_id, ':', 1)) AS ontology,
        count(*) OVER (PARTITION BY object_id) AS n
    FROM (SELECT DISTINCT label, object_id FROM {{claims}} WHERE contains(object_id, ':'))
)
SELECT a.object_id AS object_a, b.object_id AS object_b, count(*) AS shared_labels,
    count(*) / (a.n + b.n - count(*)) AS jaccard, min(a.label) AS example_label
FROM links a JOIN links b
    ON a.label = b.label AND a.object_id < b.object_id AND a.ontology <> b.ontology
GROUP BY a.object_id, b.object_id, a.n, b.n
