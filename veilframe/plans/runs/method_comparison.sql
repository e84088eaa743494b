-- Private gradient descent, the ensembles and the non-private baseline at equal settings.
WITH runs AS (
    FROM run_results WHERE status = 'OK' AND epochs IS NOT NULL AND best_accuracy IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY study_id, dataset, method, epochs, if(method = 'sgd', NULL, target_eps),
                     if(method = 'ensemble', nb_teachers, NULL)
        ORDER BY run_id DESC) = 1
)
SELECT study_id, dataset, epochs, d.target_eps, e.nb_teachers, d.best_accuracy AS dpsgd_accuracy,
       e.best_accuracy AS ensemble_accuracy, s.best_accuracy AS sgd_accuracy,
       100 * (d.best_accuracy - e.best_accuracy) AS gap_points, e.best_accuracy <= 0.2 AS near_random,
       round(e.train_rows / nullif(e.nb_teachers, 0))::BIGINT AS examples_per_teacher
FROM (FROM runs WHERE method = 'dpsgd' AND target_eps IS NOT NULL) AS d
LEFT JOIN (FROM runs WHERE method = 'ensemble' AND nb_teachers IS NOT NULL) AS e
    USING (study_id, dataset, epochs, target_eps)
LEFT JOIN (FROM runs WHERE method = 'sgd') AS s USING (study_id, dataset, epochs)
