-- The class probabilities of every complete image under its dataset's first model.
WITH scored AS (
    SELECT image_id, dataset,
           [bias[c + 1]::DOUBLE
            + list_dot_product(weights[c * len(pixels) + 1:(c + 1) * len(pixels)]::DOUBLE[], pixels::DOUBLE[]) / 255
            FOR c IN range(10)] AS scores
    FROM (FROM labelled_images WHERE len(pixels) = channels * height * width)
    JOIN (FROM teacher_models QUALIFY teacher_no = min(teacher_no) OVER (PARTITION BY dataset)) USING (dataset)
)
SELECT image_id, dataset, [exp(s) / total FOR s IN scores] AS probs,
       (list_position(scores, list_max(scores)) - 1)::INT AS predicted
FROM (SELECT *, list_sum([exp(s) FOR s IN scores]) AS total FROM scored)
