-- Each generalized class, and the income that it reveals if all its members share one.
SELECT zip // 1000 * 1000 AS zip, sex, age // 10 * 10 AS age, count(*) AS n,
       count(DISTINCT target) AS distinct_targets, count(DISTINCT target) = 1 AS homogeneous,
       CASE WHEN count(DISTINCT target) = 1 THEN min(target) END AS revealed_target
FROM census_people GROUP BY 1, 2, 3
