-- The census without identifiers, with coarser zip and age and with sex masked.
SELECT * EXCLUDE (name, dob, ssn) REPLACE (zip // 100 * 100 AS zip, age // 10 * 10 AS age, '*' AS sex)
FROM census_people
