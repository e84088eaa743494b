-- The votes of every query, once all predictions have arrived.
WITH valid AS (
    SELECT DISTINCT * FROM teacher_predictions WHERE len(probs) = 10 AND len([p FOR p IN probs IF NOT isnan(p)]) = 10
), ballots AS (
    SELECT ensemble_id, image_id, list(list_position(probs, list_max(probs)) - 1) AS cast_votes,
           (epoch_us(max(scored_at)) - epoch_us(min(scored_at))) // 1000000 AS span_seconds
    FROM valid GROUP BY 1, 2
)
SELECT ensemble_id, image_id, votes, (list_position(votes, list_max(votes)) - 1)::INT AS leader, span_seconds
FROM (SELECT *, [len([v FOR v IN cast_votes IF v = c])::INT FOR c IN range(10)] AS votes FROM ballots)
