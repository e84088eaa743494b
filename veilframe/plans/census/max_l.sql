-- The largest k and l of income when occupation is the only quasi-identifier.
WITH classes AS (
    SELECT count(*) AS n, count(DISTINCT target) AS distinct_values,
           list_max(map_values(histogram(target))) / count(target) AS top_share,
           CASE WHEN count(target) > 0 THEN entropy(target) END AS bits
    FROM census_people GROUP BY occupation
)
SELECT 'occupation' AS qi_set, count(*) AS classes, min(n) AS k,
       count(*) FILTER (distinct_values = 1) AS homogeneous_classes,
       1 / max(top_share) AS max_l_probabilistic, pow(2, min(bits)) AS max_l_entropy
FROM classes
