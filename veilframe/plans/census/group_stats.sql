-- Counts and mean age by education, and by education and sex.
SELECT (2 - grouping(sex))::INT AS depth, education, sex, count(*) AS n, count(age) AS n_ages, avg(age) AS mean_age,
       count(age) = 1 AS single_person
FROM census_people GROUP BY GROUPING SETS ((education), (education, sex))
