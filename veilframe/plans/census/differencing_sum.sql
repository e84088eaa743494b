-- What the sum of all ages, with and without the rows that a selector picks, gives away.
WITH selections AS (
    SELECT row_id, age, 'name' AS selector, [name] AS picked FROM census_people
    UNION ALL SELECT row_id, age, 'zip+dob+sex', [zip::TEXT, dob, sex] FROM census_people
), sums AS (
    SELECT row_id, selector, count(*) OVER same AS matched, (SELECT sum(age) FROM census_people)::BIGINT AS sum_all,
           (sum(age) OVER same)::BIGINT AS recovered
    FROM selections WHERE age IS NOT NULL AND list_count(picked) = len(picked)
    WINDOW same AS (PARTITION BY selector, picked)
)
SELECT row_id, selector, matched, sum_all, sum_all - recovered AS sum_without, recovered, matched = 1 AS exposed
FROM sums
