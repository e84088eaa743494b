-- How many people each set of known attributes singles out.
WITH people AS (
    SELECT 'zip' AS known, [zip::TEXT] AS facts, target FROM census_people
    UNION ALL SELECT 'dob', [dob], target FROM census_people
    UNION ALL SELECT 'zip+dob', [zip::TEXT, dob], target FROM census_people
    UNION ALL SELECT 'zip+age+sex', [zip::TEXT, age::TEXT, sex], target FROM census_people
    UNION ALL SELECT 'zip+dob+sex', [zip::TEXT, dob, sex], target FROM census_people
    UNION ALL
    SELECT 'age+sex+education+marital_status', [age::TEXT, sex, education, marital_status], target FROM census_people
), linked AS (
    SELECT known,
           CASE WHEN list_count(facts) = len(facts) THEN count(*) OVER class END AS candidates,
           count(DISTINCT target) OVER class AS targets
    FROM people WINDOW class AS (PARTITION BY known, facts)
)
SELECT known, count(*) AS people, count(candidates) AS linkable, count(*) FILTER (candidates = 1) AS singled_out,
       count(*) FILTER (candidates <= 5) AS at_most_five, count(candidates) FILTER (targets = 1) AS target_revealed,
       avg(1 / candidates) AS mean_risk
FROM linked GROUP BY known
