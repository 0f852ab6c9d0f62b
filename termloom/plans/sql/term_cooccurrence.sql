WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY object_id) AS n
    FROM (
        SELECT DISTINCT [source_name, study, bioentity] AS specimen, object_id
        FROM {{parsed}}
        WHERE object_id IS NOT NULL AND study <> '' AND bioentity <> ''
    )
)
SELECT a.object_id AS object_a, b.object_id AS object_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(DISTINCT specimen) FROM members) / (a.n * b.n) AS lift
FROM members a JOIN members b ON a.specimen = b.specimen AND a.object_id < b.object_id
GROUP BY a.object_id, b.object_id, a.n, b.n
HAVING count(*) > 1
