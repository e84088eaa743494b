-- The metrics record of every successful run.
SELECT DISTINCT run_id, study_id, method, dataset, epochs, nb_teachers, batch_size, lr, sigma AS noise_scale,
       target_eps AS target_epsilon, achieved_eps AS achieved_epsilon, if(method = 'sgd', NULL, 1e-5) AS delta,
       final_accuracy, best_accuracy
FROM run_results WHERE status = 'OK'
