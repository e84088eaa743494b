-- The votes per class of every query.
WITH ballots AS (
    SELECT DISTINCT ensemble_id, image_id, teacher_no,
           CASE WHEN len(probs) = 10 AND len([p FOR p IN probs IF NOT isnan(p)]) = 10
                THEN list_position(probs, list_max(probs)) - 1 END AS vote
    FROM teacher_predictions
)
SELECT ensemble_id, image_id, [len([v FOR v IN cast_votes IF v = c])::INT FOR c IN range(10)] AS votes,
       list_count(cast_votes)::INT AS teachers, (len(cast_votes) - list_count(cast_votes))::INT AS rejected
FROM (SELECT ensemble_id, image_id, list(vote) AS cast_votes FROM ballots GROUP BY 1, 2)
