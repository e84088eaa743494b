-- k, suppression cost, homogeneity and largest l under five views of the census.
WITH people AS (
    SELECT 'raw' AS view_name, [education, marital_status] AS class, target AS value FROM census_people
    UNION ALL
    SELECT 'birth', [education, marital_status, sex], dob FROM census_people
    UNION ALL
    SELECT 'coarse',
           [CASE WHEN education_num < 9 THEN '<HS' WHEN education_num >= 9 THEN '>=HS' ELSE education END,
            if(marital_status IN ('Never-married', 'Divorced', 'Separated', 'Not Married'), 'no', 'yes')],
           target
    FROM census_people
    UNION ALL
    SELECT 'zip2', [sex, (age // 10)::TEXT, (zip // 100)::TEXT], target FROM census_people
    UNION ALL
    SELECT 'zip3', [sex, (age // 10)::TEXT, (zip // 1000)::TEXT], target FROM census_people
), classes AS (
    SELECT view_name, count(*) AS n, count(DISTINCT value) AS distinct_values,
           list_max(map_values(histogram(value))) / count(value) AS top_share,
           CASE WHEN count(value) > 0 THEN entropy(value) END AS bits
    FROM people GROUP BY view_name, class
)
SELECT view_name, count(*) AS classes, min(n) AS k,
       sum(if(n < 3, n, 0))::BIGINT AS rows_below_3, sum(if(n < 7, n, 0))::BIGINT AS rows_below_7,
       count(*) FILTER (distinct_values = 1) AS homogeneous_classes,
       1 / max(top_share) AS max_l_probabilistic, pow(2, min(bits)) AS max_l_entropy
FROM classes GROUP BY view_name
