-- Every usable share plus five and times five.
SELECT DISTINCT record_id, operand, x, (y + 5) % 8191 AS y_plus, 5 * y % 8191 AS y_times
FROM secret_shares WHERE y BETWEEN 0 AND 8190
