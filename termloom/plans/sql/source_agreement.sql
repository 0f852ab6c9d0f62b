WITH sets AS (
    SELECT source_name, label, list(object_id ORDER BY object_id) AS terms,
        sum(count(*)) OVER (PARTITION BY source_name) AS n_links
    FROM {{claims}}
    GROUP BY source_name, label
)
SELECT a.source_name AS source_a, b.source_name AS source_b, count(*) AS shared_labels,
    count(*) FILTER (a.terms = b.terms) AS same_terms,
    count(*) FILTER (a.terms <> b.terms AND list_has_any(a.terms, b.terms)) AS partly_same,
    count(*) FILTER (NOT list_has_any(a.terms, b.terms)) AS disjoint_terms,
    sum(len(list_intersect(a.terms, b.terms)))
        / (a.n_links + b.n_links - sum(len(list_intersect(a.terms, b.terms)))) AS jaccard
FROM sets a JOIN sets b ON a.label = b.label AND a.source_name < b.source_name
GROUP BY a.source_name, b.source_name, a.n_links, b.n_links
