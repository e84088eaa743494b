-- The accuracy points that each private method gives up at each budget.
WITH runs AS (
    FROM run_results WHERE status = 'OK' AND best_accuracy IS NOT NULL
), baselines AS (
    SELECT study_id, dataset, max(best_accuracy) AS baseline FROM runs WHERE method = 'sgd' GROUP BY ALL
), results AS (
    SELECT study_id, dataset, method, target_eps, max(best_accuracy) AS result
    FROM runs WHERE method != 'sgd' AND achieved_eps <= target_eps GROUP BY ALL
)
SELECT dataset, method, target_eps, count(*) AS studies, avg(result) AS mean_accuracy,
       avg(100 * (baseline - result)) AS mean_cost_points, median(100 * (baseline - result)) AS median_cost_points
FROM results JOIN baselines USING (study_id, dataset) GROUP BY ALL
