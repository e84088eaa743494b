-- Whether three sets of quasi-identifiers leave the census k-anonymous, for k from 1 to 10.
WITH sets AS (
    SELECT 'education+marital_status' AS qi_set, list(n) AS sizes
    FROM (SELECT count(*) AS n FROM census_people GROUP BY education, marital_status)
    UNION ALL SELECT 'zip+sex+age', list(n) FROM (SELECT count(*) AS n FROM census_people GROUP BY zip, sex, age)
    UNION ALL SELECT 'occupation', list(n) FROM (SELECT count(*) AS n FROM census_people GROUP BY occupation)
)
SELECT qi_set, k::INT AS k, list_min(sizes) AS smallest_class, coalesce(list_min(sizes) >= k, true) AS is_anonymous,
       coalesce(len([n FOR n IN sizes IF n < k]), 0) AS classes_below_k
FROM (SELECT *, unnest(range(1, 11)) AS k FROM sets)
