-- Every metrics file, with the members that the methods name differently brought together.
WITH records AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS j
    FROM run_files WHERE suffix(file_path, '_metrics.json')
)
SELECT file_id, study_id, method, j IS NOT NULL AS readable, j ->> 'dataset' AS dataset,
       (j ->> 'epochs')::INT AS epochs, (j ->> 'nb_teachers')::INT AS nb_teachers,
       (j ->> 'noise_scale')::DOUBLE AS sigma,
       coalesce(j ->> 'epsilon', j ->> 'achieved_epsilon')::DOUBLE AS epsilon, (j ->> 'delta')::DOUBLE AS delta,
       coalesce(j ->> 'student_accuracy', j ->> 'final_accuracy')::DOUBLE AS accuracy
FROM records
