-- Each prediction's most likely class and its probability.
SELECT DISTINCT ensemble_id, image_id, teacher_no,
       CASE WHEN len(probs) = 10 AND len([p FOR p IN probs IF NOT isnan(p)]) = 10
            THEN list_position(probs, list_max(probs)) - 1 END AS label,
       probs[label + 1]::DOUBLE AS confidence
FROM teacher_predictions
