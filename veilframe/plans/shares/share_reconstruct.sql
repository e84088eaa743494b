-- Each sharing opened from every three of its shares; it is consistent if they all give one parabola.
-- Lagrange denominators on the points 1 to 5 divide 24, and 5802 is the inverse of 24 modulo 8191.
WITH usable AS (
    SELECT DISTINCT record_id, operand, x, y FROM secret_shares WHERE y BETWEEN 0 AND 8190
), triples AS (
    SELECT record_id, operand,
           [((a.y * (z - b.x) * (z - c.x) * 24 // ((a.x - b.x) * (a.x - c.x))
            + b.y * (z - a.x) * (z - c.x) * 24 // ((b.x - a.x) * (b.x - c.x))
            + c.y * (z - a.x) * (z - b.x) * 24 // ((c.x - a.x) * (c.x - b.x))) * 5802 % 8191 + 8191) % 8191
            FOR z IN [0, 1, 2]] AS parabola
    FROM usable AS a JOIN usable AS b USING (record_id, operand) JOIN usable AS c USING (record_id, operand)
    WHERE a.x < b.x AND b.x < c.x
), opened AS (
    SELECT record_id, operand, count(DISTINCT parabola) AS parabolas, min(parabola[1]) AS value
    FROM triples GROUP BY 1, 2
), sharings AS (
    SELECT record_id, operand, (count(DISTINCT x) FILTER (y BETWEEN 0 AND 8190))::INT AS n_shares
    FROM secret_shares GROUP BY 1, 2
)
SELECT record_id, operand, n_shares,
       CASE WHEN n_shares < 3 THEN 'too_few' WHEN parabolas > 1 THEN 'inconsistent' ELSE 'ok' END AS status,
       CASE WHEN parabolas = 1 THEN value END AS secret
FROM sharings LEFT JOIN opened USING (record_id, operand)
