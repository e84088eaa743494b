-- The generalized records whose class has three members and no income value above four fifths.
WITH people AS (
    SELECT zip // 1000 * 1000 AS zip, age // 10 * 10 AS age, sex, occupation, target FROM census_people
), counted AS (
    SELECT *, count(target) OVER (PARTITION BY zip, age, sex, target) AS alike FROM people
)
SELECT * EXCLUDE (alike) FROM counted
WINDOW class AS (PARTITION BY zip, age, sex)
QUALIFY count(*) OVER class >= 3 AND count(target) OVER class > 0
    AND 5 * max(alike) OVER class <= 4 * count(target) OVER class
