SELECT label, first(object_id ORDER BY n DESC, object_id) AS object_id, max(n) AS votes,
    coalesce(list(n ORDER BY n DESC)[2], 0) AS runner_up_votes, max(n) / sum(n) AS vote_share
FROM (SELECT label, object_id, count(*) AS n FROM {{claims}} GROUP BY ALL)
GROUP BY label
