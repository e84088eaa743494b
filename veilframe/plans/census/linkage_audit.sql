-- Each person's candidates in the de-identified table, by zip, age and sex.
WITH classes AS (
    SELECT zip, age, sex, count(*) AS n, CASE WHEN count(DISTINCT target) = 1 THEN min(target) END AS revealed_target
    FROM census_people GROUP BY zip, age, sex
)
SELECT row_id, coalesce(n, 0) AS candidates, coalesce(n, 0) = 1 AS reidentified, revealed_target
FROM census_people LEFT JOIN classes USING (zip, age, sex)
