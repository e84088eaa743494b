-- Every line of every sweep summary, with its cells typed and named alike.
WITH lines AS (
    SELECT file_id, study_id, method, string_split(split_part(body, chr(10), 1), chr(9)) AS header,
           unnest(string_split(body, chr(10))) AS line, generate_subscripts(string_split(body, chr(10)), 1) AS line_no
    FROM run_files WHERE suffix(file_path, 'summary.tsv')
), named AS (
    SELECT *, CASE WHEN len(header) = len(string_split(line, chr(9)))
                   THEN map(header, string_split(line, chr(9))) END AS c
    FROM lines WHERE line_no > 1 AND line != ''
)
SELECT file_id, line_no::INT AS line_no, study_id, method,
       CASE WHEN c IS NULL THEN 'malformed' WHEN c['status'] = 'OK' THEN 'ok' ELSE 'failed' END AS outcome,
       nullif(nullif(c['dataset'], ''), '-') AS dataset,
       try_cast(coalesce(c['epochs'], c['teacher_epochs']) AS INT) AS epochs,
       try_cast(c['nb_teachers'] AS INT) AS nb_teachers,
       try_cast(coalesce(c['target_eps'], c['epsilon_target']) AS DOUBLE) AS target_eps,
       try_cast(c['sigma'] AS DOUBLE) AS sigma,
       try_cast(coalesce(c['achieved_eps'], c['epsilon_achieved']) AS DOUBLE) AS achieved_eps,
       try_cast(coalesce(c['final_accuracy'], c['accuracy']) AS DOUBLE) AS final_accuracy,
       try_cast(coalesce(c['best_accuracy'], c['accuracy']) AS DOUBLE) AS best_accuracy,
       try_cast(c['wall_time_s'] AS DOUBLE) AS wall_time_s
FROM named
