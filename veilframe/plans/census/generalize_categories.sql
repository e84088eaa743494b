-- Education and marital status in two categories each.
SELECT row_id,
       CASE WHEN education_num < 9 THEN '<HS' WHEN education_num >= 9 THEN '>=HS' ELSE education END AS education,
       if(marital_status IN ('Never-married', 'Divorced', 'Separated', 'Not Married'), 'Not Married', 'Married')
           AS marital_status,
       target
FROM census_people
