-- The sum of the two operands' shares at each point, or which of them is missing.
WITH usable AS (SELECT DISTINCT * FROM secret_shares WHERE y BETWEEN 0 AND 8190)
SELECT record_id, x, CASE WHEN a.y IS NULL THEN 'missing_a' WHEN b.y IS NULL THEN 'missing_b' ELSE 'ok' END AS status,
       (a.y + b.y) % 8191 AS y
FROM (FROM usable WHERE operand = 'a') AS a FULL JOIN (FROM usable WHERE operand = 'b') AS b USING (record_id, x)
