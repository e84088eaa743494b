-- Probabilistic and entropy 2-diversity of birth dates under three sets of quasi-identifiers.
WITH people AS (
    SELECT 'education+marital_status+sex' AS qi_set, [education, marital_status, sex] AS class, dob FROM census_people
    UNION ALL SELECT 'education+sex', [education, sex], dob FROM census_people
    UNION ALL SELECT 'marital_status+sex', [marital_status, sex], dob FROM census_people
), classes AS (
    SELECT qi_set, count(*) AS n, list_max(map_values(histogram(dob))) AS top, entropy(dob) AS bits
    FROM people WHERE dob IS NOT NULL GROUP BY qi_set, class
), tests AS (
    SELECT qi_set, n, unnest(['probabilistic', 'entropy']) AS kind, unnest([2 * top > n, bits < 1 - 1e-12]) AS fails
    FROM classes
)
SELECT qi_set, kind, count(*) AS classes, count(*) FILTER (fails) AS failing_classes,
       sum(if(fails, n, 0))::BIGINT AS failing_rows, NOT bool_or(fails) AS is_diverse
FROM tests GROUP BY qi_set, kind
