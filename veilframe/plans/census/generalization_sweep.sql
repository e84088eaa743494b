-- The classes and rows below k at every level of zip and age generalization.
WITH by_zip AS (
    SELECT zip, age, sex, unnest(range(6))::INT AS zip_digits FROM census_people
), classes AS (
    SELECT zip_digits, age_digits, count(*) AS n
    FROM (SELECT *, unnest(range(3))::INT AS age_digits FROM by_zip)
    GROUP BY zip_digits, age_digits, zip // pow(10, zip_digits)::BIGINT, age // pow(10, age_digits)::BIGINT, sex
)
SELECT k, zip_digits, age_digits, sum(n)::BIGINT AS total_rows, count(*) AS classes,
       count(*) FILTER (n < k) AS classes_below_k, sum(if(n < k, n, 0))::BIGINT AS rows_below_k
FROM (SELECT *, unnest([3, 7]) AS k FROM classes) GROUP BY k, zip_digits, age_digits
