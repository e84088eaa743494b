-- The first half of each dataset's usable test images, up to a thousand, as queries.
SELECT image_id, dataset, role, if(role = 'eval', label, NULL) AS label
FROM (
    SELECT *, if(row_number() OVER (PARTITION BY dataset ORDER BY image_id)
                     <= least(1000, count(*) OVER (PARTITION BY dataset) // 2), 'query', 'eval') AS role
    FROM labelled_images WHERE split = 'test' AND len(pixels) = channels * height * width AND label BETWEEN 0 AND 9
)
