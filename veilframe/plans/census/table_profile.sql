-- Nulls, distinct values, extremes and mean of every census column.
WITH numbers AS (
    FROM (SELECT zip, age, education_num, hours_per_week, capital_gain FROM census_people)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), texts AS (
    FROM (SELECT name, dob, ssn, sex, education, marital_status, occupation, target FROM census_people)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) AS total_rows, count(*) - count(value) AS null_rows,
       count(DISTINCT value) AS distinct_values, min(value)::TEXT AS min_value, max(value)::TEXT AS max_value,
       avg(value) AS mean
FROM numbers GROUP BY column_name
UNION ALL
SELECT column_name, count(*), count(*) - count(value), count(DISTINCT value), min(value), max(value), NULL
FROM texts GROUP BY column_name
