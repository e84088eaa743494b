-- For each k, the policy that keeps the most classes while suppressing at most 2% of the rows.
WITH by_zip AS (
    SELECT zip, age, sex, unnest(range(6))::INT AS zip_digits FROM census_people
), by_age AS (
    SELECT *, unnest(range(3))::INT AS age_digits FROM by_zip
), classes AS (
    SELECT zip_digits, age_digits, sex_masked, count(*) AS n
    FROM (SELECT *, unnest([false, true]) AS sex_masked FROM by_age)
    GROUP BY zip_digits, age_digits, sex_masked,
             zip // pow(10, zip_digits)::BIGINT, age // pow(10, age_digits)::BIGINT, if(sex_masked, '*', sex)
), policies AS (
    SELECT k, zip_digits, age_digits, sex_masked,
           count(*) FILTER (n >= k) AS kept_classes, sum(if(n < k, n, 0))::BIGINT AS suppressed_rows
    FROM (SELECT *, unnest([3, 7]) AS k FROM classes)
    GROUP BY k, zip_digits, age_digits, sex_masked
    HAVING 50 * suppressed_rows <= sum(n)
)
SELECT * FROM policies
QUALIFY row_number() OVER (PARTITION BY k ORDER BY kept_classes DESC, zip_digits, age_digits, sex_masked) = 1
