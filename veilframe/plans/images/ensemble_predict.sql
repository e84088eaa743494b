-- The class probabilities of every complete test image under every model of its dataset.
WITH scored AS (
    SELECT image_id, teacher_no, dataset,
           [bias[c + 1]::DOUBLE
            + list_dot_product(weights[c * len(pixels) + 1:(c + 1) * len(pixels)]::DOUBLE[], pixels::DOUBLE[]) / 255
            FOR c IN range(10)] AS scores
    FROM (FROM labelled_images WHERE split = 'test' AND len(pixels) = channels * height * width)
    JOIN teacher_models USING (dataset)
)
SELECT image_id, teacher_no, dataset, [exp(s) / total FOR s IN scores] AS probs,
       (list_position(scores, list_max(scores)) - 1)::INT AS predicted
FROM (SELECT *, list_sum([exp(s) FOR s IN scores]) AS total FROM scored)
