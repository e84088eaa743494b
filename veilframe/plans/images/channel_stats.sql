-- The mean and population deviation of each channel's training pixels.
SELECT dataset, channel, count(*) AS n_pixels, avg(value) AS mean, stddev_pop(value) AS std
FROM (
    SELECT dataset, (unnest(range(len(pixels))) // (height * width))::INT AS channel, unnest(pixels) / 255 AS value
    FROM labelled_images WHERE split = 'train' AND len(pixels) = channels * height * width
)
GROUP BY dataset, channel
