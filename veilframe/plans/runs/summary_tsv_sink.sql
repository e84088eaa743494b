-- Every run as it reads back from a one-line, tab-separated summary.
SELECT DISTINCT run_id, study_id, method, nullif(regexp_replace(dataset, '[\t\r\n]', ' ', 'g'), '-') AS dataset, epochs,
       nb_teachers, target_eps, sigma, achieved_eps, final_accuracy, best_accuracy, wall_time_s,
       nullif(regexp_replace(status, '[\t\r\n]', ' ', 'g'), '-') AS status
FROM run_results
