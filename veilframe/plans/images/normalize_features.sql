-- Every complete image, standardized by its dataset's training statistics.
WITH cells AS (
    SELECT image_id, dataset, split, label, height * width AS area, unnest(range(len(pixels))) AS j,
           unnest(pixels) / 255 AS value
    FROM labelled_images WHERE len(pixels) = channels * height * width
), channels AS (
    SELECT dataset, j // area AS channel, avg(value) AS mean, if(min(value) = max(value), 0, stddev_pop(value)) AS std
    FROM cells WHERE split = 'train' GROUP BY 1, 2
)
SELECT image_id, cells.dataset, split, label, list(if(std = 0, 0, (value - mean) / std) ORDER BY j) AS features
FROM cells JOIN channels ON cells.dataset = channels.dataset AND j // area = channel GROUP BY 1, 2, 3, 4
