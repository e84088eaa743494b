-- Every teacher's share of correct votes.
WITH ballots AS (
    SELECT DISTINCT ensemble_id, image_id, teacher_no,
           CASE WHEN len(probs) = 10 AND len([p FOR p IN probs IF NOT isnan(p)]) = 10
                THEN list_position(probs, list_max(probs)) - 1 END AS vote
    FROM teacher_predictions
)
SELECT ensemble_id, teacher_no, count(vote = label) AS scored, count(*) FILTER (vote = label) AS correct,
       avg((vote = label)::INT) AS accuracy
FROM ballots LEFT JOIN (FROM labelled_images WHERE label BETWEEN 0 AND 9) USING (image_id) GROUP BY 1, 2
