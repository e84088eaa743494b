-- Each custodian's sum per pool, and the opened total. Five values lie on a parabola if their third differences vanish.
WITH complete AS (
    FROM (SELECT DISTINCT * FROM secret_shares WHERE y BETWEEN 0 AND 8190)
    QUALIFY count(*) OVER (PARTITION BY record_id, operand) = 5
), sums AS (
    SELECT pool_id, operand, x, count(*) AS records, (sum(y) % 8191)::BIGINT AS y FROM complete GROUP BY 1, 2, 3
)
SELECT pool_id, operand, x, records, y,
       CASE WHEN (s[4] - 3 * s[3] + 3 * s[2] - s[1]) % 8191 = 0 AND (s[5] - 3 * s[4] + 3 * s[3] - s[2]) % 8191 = 0
            THEN (3 * s[1] + 3 * (8191 - s[2]) + s[3]) % 8191 END AS total
FROM sums JOIN (SELECT pool_id, operand, list(y ORDER BY x) AS s FROM sums GROUP BY 1, 2) USING (pool_id, operand)
