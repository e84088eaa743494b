-- The latest successful run of each setting, among the stored runs and the summaries' lines.
WITH lines AS (
    SELECT *, string_split(split_part(body, chr(10), 1), chr(9)) AS header,
           unnest(string_split(body, chr(10))) AS line, generate_subscripts(string_split(body, chr(10)), 1) AS line_no
    FROM run_files WHERE suffix(file_path, 'summary.tsv')
), named AS (
    SELECT *, CASE WHEN len(header) = len(string_split(line, chr(9)))
                   THEN map(header, string_split(line, chr(9))) END AS c
    FROM lines WHERE line_no > 1
), candidates AS (
    SELECT study_id, method, dataset, epochs, nb_teachers, target_eps, 'stored' AS origin, run_id AS source_id,
           final_accuracy, finished_at AS recorded_at, 0 AS line_no
    FROM run_results WHERE status = 'OK'
    UNION ALL
    SELECT study_id, method, nullif(nullif(c['dataset'], ''), '-'),
           try_cast(coalesce(c['epochs'], c['teacher_epochs']) AS INT), try_cast(c['nb_teachers'] AS INT),
           try_cast(coalesce(c['target_eps'], c['epsilon_target']) AS DOUBLE), 'file', file_id,
           try_cast(coalesce(c['final_accuracy'], c['accuracy']) AS DOUBLE), written_at, line_no
    FROM named WHERE c['status'] = 'OK'
)
SELECT * EXCLUDE (recorded_at, line_no) FROM candidates
QUALIFY row_number() OVER (PARTITION BY study_id, method, dataset, epochs, nb_teachers, target_eps
                           ORDER BY recorded_at DESC, origin, source_id DESC, line_no DESC) = 1
