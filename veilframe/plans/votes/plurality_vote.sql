-- The most-voted class of every query, and its lead.
WITH counts AS (
    SELECT ensemble_id, image_id, list_position(probs, list_max(probs)) - 1 AS vote, count(DISTINCT teacher_no) AS n
    FROM teacher_predictions WHERE len(probs) = 10 AND len([p FOR p IN probs IF NOT isnan(p)]) = 10 GROUP BY ALL
)
SELECT ensemble_id, image_id, first(vote ORDER BY n DESC, vote)::INT AS label, max(n)::INT AS top_votes,
       (max(n) - coalesce(list(n ORDER BY n DESC)[2], 0))::INT AS margin, max(n) / sum(n) AS agreement
FROM counts GROUP BY 1, 2
