-- Smoothstep estimates of ensemble runs between measured sizes (t) and epochs (e).
WITH points AS (
    FROM run_results
    WHERE method = 'ensemble' AND status = 'OK' AND nb_teachers IS NOT NULL AND epochs IS NOT NULL
      AND target_eps IS NOT NULL AND best_accuracy IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY study_id, dataset, target_eps, nb_teachers, epochs ORDER BY run_id DESC) = 1
), series AS (
    SELECT study_id, dataset, target_eps, list(nb_teachers) AS ts, list(epochs) AS es,
           map(list([nb_teachers, epochs]), list([best_accuracy, achieved_eps])) AS grid,
           unnest([25, 75, 100, 250]) AS probe_teachers
    FROM points GROUP BY study_id, dataset, target_eps
), probes AS (
    SELECT *, least(greatest(probe_teachers, list_min(ts)), list_max(ts)) AS t,
           least(greatest(probe_epochs, list_min(es)), list_max(es)) AS e
    FROM (SELECT *, unnest([60, 125, 200]) AS probe_epochs FROM series)
), brackets AS (
    SELECT *, if(t0 = t1, 0, (t - t0) / (t1 - t0)) AS ft, if(e0 = e1, 0, (e - e0) / (e1 - e0)) AS fe
    FROM (SELECT *, coalesce(list_max([p FOR p IN ts IF p < t]), t) AS t0, list_min([p FOR p IN ts IF p >= t]) AS t1,
                 coalesce(list_max([p FOR p IN es IF p < e]), e) AS e0, list_min([p FOR p IN es IF p >= e]) AS e1
          FROM probes)
), along_teachers AS (
    SELECT *, [[grid[[t0, p]][m] + (grid[[t1, p]][m] - grid[[t0, p]][m]) * ft * ft * (3 - 2 * ft) FOR p IN [e0, e1]]
               FOR m IN [1, 2]] AS v
    FROM brackets
)
SELECT study_id, dataset, target_eps, probe_teachers, probe_epochs, t != probe_teachers OR e != probe_epochs AS clamped,
       v[1][1] + (v[1][2] - v[1][1]) * fe * fe * (3 - 2 * fe) AS accuracy,
       v[2][1] + (v[2][2] - v[2][1]) * fe * fe * (3 - 2 * fe) AS epsilon
FROM along_teachers
