-- The generalized records whose class reaches three members, once all have arrived.
SELECT zip // 100 * 100 AS zip, age // 10 * 10 AS age, sex, education, target FROM census_people
QUALIFY count(*) OVER (PARTITION BY zip // 100, age // 10, sex) >= 3
