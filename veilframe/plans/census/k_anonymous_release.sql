-- The generalized records whose class has at least seven members.
SELECT * EXCLUDE (row_id, name, dob, ssn) REPLACE (zip // 1000 * 1000 AS zip, age // 10 * 10 AS age)
FROM census_people
QUALIFY count(*) OVER (PARTITION BY zip // 1000, age // 10, sex) >= 7
