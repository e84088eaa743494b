-- Each data line of the census exports with its status and, if it is sound, its typed values.
WITH cut AS (
    SELECT line_id,
           regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",][^,]*|),){13}') AS well_formed,
           [nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM census_lines
    WHERE raw_line NOT IN (
        '',
        'Name,DOB,SSN,Zip,Age,Sex,Education,Education-Num,Marital Status,Occupation,Hours per week,Capital Gain,Target'
    )
), judged AS (
    SELECT line_id,
           CASE WHEN NOT well_formed THEN 'bad_shape'
                WHEN len([1 FOR n IN [f[4], f[5], f[8], f[11], f[12]] IF NOT regexp_full_match(n, '-?[0-9]+')]) > 0
                  OR len([1 FOR n IN [f[4], f[5]] IF n IS NOT NULL AND try_cast(n AS BIGINT) IS NULL]) > 0
                  OR len([1 FOR n IN [f[8], f[11], f[12]] IF n IS NOT NULL AND try_cast(n AS INT) IS NULL]) > 0
                THEN 'bad_number'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN f END AS v
    FROM cut
)
SELECT line_id, status, v[1] AS name, v[2] AS dob, v[3] AS ssn, v[4]::BIGINT AS zip, v[5]::BIGINT AS age,
       v[6] AS sex, v[7] AS education, v[8]::INT AS education_num, v[9] AS marital_status, v[10] AS occupation,
       v[11]::INT AS hours_per_week, v[12]::INT AS capital_gain, v[13] AS target
FROM judged
