-- Each pool's sum of products, opened with the Lagrange weights of the points 1 to 5.
WITH usable AS (
    SELECT DISTINCT * FROM secret_shares WHERE y BETWEEN 0 AND 8190
), products AS (
    SELECT record_id, sum([5, -10, 10, -5, 1][x] * a.y * b.y) AS product
    FROM (FROM usable WHERE operand = 'a') AS a JOIN (FROM usable WHERE operand = 'b') AS b USING (record_id, x)
    GROUP BY record_id HAVING count(*) = 5
)
SELECT pool_id, count(product) AS records, count(*) - count(product) AS skipped_records,
       coalesce((sum(product) % 8191 + 8191) % 8191, 0)::BIGINT AS inner_product
FROM (SELECT DISTINCT pool_id, record_id FROM secret_shares) LEFT JOIN products USING (record_id) GROUP BY pool_id
