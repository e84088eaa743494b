-- The measured values of each parameter, per dataset and per study.
WITH measured AS (
    SELECT study_id, dataset, unnest(['epochs', 'nb_teachers', 'target_eps']) AS parameter,
           unnest([epochs, nb_teachers, target_eps]) AS value
    FROM run_results WHERE status = 'OK'
)
SELECT study_id, dataset, parameter, list_sort(list(DISTINCT value)) AS points, min(value) AS low, max(value) AS high
FROM measured WHERE value IS NOT NULL GROUP BY study_id, parameter, ROLLUP (dataset)
