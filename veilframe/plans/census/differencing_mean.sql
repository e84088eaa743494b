-- What an education group's mean age and size, with and without one name, give away.
WITH means AS (
    SELECT row_id, name, count(*) OVER everyone AS n, avg(age) OVER everyone AS mean_all,
           count(*) OVER everyone - count(*) OVER namesakes AS n_without,
           sum(age) OVER everyone - sum(age) OVER namesakes AS sum_without
    FROM census_people WHERE age IS NOT NULL
    WINDOW everyone AS (PARTITION BY education), namesakes AS (PARTITION BY education, name)
)
SELECT row_id, n, mean_all, n_without, sum_without / nullif(n_without, 0) AS mean_without,
       round(n * mean_all - coalesce(n_without * mean_without, 0))::BIGINT AS recovered, n - n_without = 1 AS exposed
FROM means WHERE name IS NOT NULL
