-- The first hundred records.
SELECT row_id, education, marital_status, target FROM census_people ORDER BY row_id LIMIT 100
