-- Every class of zip, sex and age with its size and the rank of that size.
SELECT zip, sex, age, count(*) AS n, rank() OVER (ORDER BY count(*) DESC) AS size_rank
FROM census_people GROUP BY zip, sex, age
