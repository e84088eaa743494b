-- The count and share of each income value by coarse education and marital status.
WITH people AS (
    SELECT CASE WHEN education_num < 9 THEN '<HS' WHEN education_num >= 9 THEN '>=HS' ELSE education END AS education,
           if(marital_status IN ('Never-married', 'Divorced', 'Separated', 'Not Married'), 'Not Married', 'Married')
               AS marital_status,
           target
    FROM census_people WHERE target IS NOT NULL
)
SELECT *, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY education, marital_status) AS share
FROM people GROUP BY education, marital_status, target
