-- How exposed the market segment is in each class of region and balance band.
SELECT n_regionkey AS region_key, try_cast(floor(c_acctbal) AS BIGINT) // 1000 * 1000 AS balance_band, count(*) AS n,
       count(DISTINCT c_mktsegment) AS distinct_segments,
       list_max(map_values(histogram(c_mktsegment))) / count(c_mktsegment) AS top_share,
       CASE WHEN count(c_mktsegment) > 0 THEN pow(2, entropy(c_mktsegment)) END AS entropy_l
FROM customer LEFT JOIN nation ON c_nationkey = n_nationkey GROUP BY 1, 2
