-- The records that repeat an earlier one, in three sets of columns.
WITH copies AS (
    SELECT 'identified' AS column_set, n FROM (SELECT * EXCLUDE (row_id), count(*) AS n FROM census_people GROUP BY ALL)
    UNION ALL
    SELECT 'deidentified', n
    FROM (SELECT * EXCLUDE (row_id, name, dob, ssn), count(*) AS n FROM census_people GROUP BY ALL)
    UNION ALL
    SELECT 'small', count(*) FROM census_people GROUP BY education, marital_status, target
)
SELECT column_set, sum(n)::BIGINT AS total_rows, count(*) AS distinct_rows, sum(n - 1)::BIGINT AS duplicate_rows,
       max(n) AS largest_group
FROM copies GROUP BY column_set
