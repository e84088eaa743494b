-- The images by dataset, split, status and label.
WITH judged AS (
    SELECT *, CASE WHEN len(pixels) IS DISTINCT FROM channels * height * width THEN 'bad_pixels'
                   WHEN label BETWEEN 0 AND 9 THEN 'ok' ELSE 'bad_label' END AS status
    FROM labelled_images
)
SELECT dataset, split, status, if(status = 'ok', label, NULL) AS label, count(*) AS images,
       (sum(list_sum(pixels)) FILTER (status = 'ok'))::BIGINT AS pixel_sum
FROM judged GROUP BY 1, 2, 3, 4
