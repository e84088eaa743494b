-- Smoothstep estimates of gradient descent runs at five epoch counts.
WITH points AS (
    FROM run_results
    WHERE method IN ('sgd', 'dpsgd') AND status = 'OK' AND epochs IS NOT NULL AND best_accuracy IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY study_id, dataset, method, target_eps, epochs ORDER BY run_id DESC) = 1
), probes AS (
    SELECT *, least(greatest(probe_epochs, list_min(axis)), list_max(axis)) AS spot
    FROM (SELECT study_id, list(DISTINCT epochs) AS axis, unnest([5, 30, 50, 75, 120]) AS probe_epochs
          FROM points GROUP BY study_id)
), brackets AS (
    SELECT *, if(lo = hi, 0, (spot - lo) / (hi - lo)) AS f
    FROM (SELECT *, list_min([p FOR p IN axis IF p >= spot]) AS hi,
                 coalesce(list_max([p FOR p IN axis IF p < spot]), spot) AS lo FROM probes)
), series AS (
    SELECT study_id, dataset, method, target_eps, map(list(epochs), list(best_accuracy)) AS a,
           map(list(epochs), list(achieved_eps)) AS e
    FROM points GROUP BY ALL
)
SELECT study_id, dataset, method, target_eps, probe_epochs, spot != probe_epochs AS clamped,
       a[lo] + (a[hi] - a[lo]) * f * f * (3 - 2 * f) AS accuracy,
       e[lo] + (e[hi] - e[lo]) * f * f * (3 - 2 * f) AS epsilon
FROM series JOIN brackets USING (study_id)
