-- Every logged epoch with its run's running best, final and best accuracy.
WITH lines AS (
    SELECT file_id, unnest(string_split(body, chr(10))) AS line,
           generate_subscripts(string_split(body, chr(10)), 1) AS line_no
    FROM run_files WHERE suffix(file_path, '.log')
), parsed AS (
    SELECT *, regexp_extract(
        line,
        '^ *Epoch (\d+)/(\d+) — loss: (nan|[-+.\de]+) \| accuracy: ([-+.\de]+)(?: \| ε = ([-+.\de]+), δ = [-+.\de]+)?$',
        ['epoch', 'planned', 'loss', 'accuracy', 'epsilon']) AS m
    FROM lines
), epochs AS (
    SELECT file_id, m.epoch::INT AS epoch, m.planned::INT AS planned, nullif(m.loss, 'nan')::DOUBLE AS loss,
           m.accuracy::DOUBLE AS accuracy, nullif(m.epsilon, '')::DOUBLE AS epsilon
    FROM parsed WHERE m.epoch != ''
    QUALIFY row_number() OVER (PARTITION BY file_id, m.epoch::INT ORDER BY line_no DESC) = 1
)
SELECT file_id, epoch, loss, accuracy, epsilon, max(accuracy) OVER (PARTITION BY file_id ORDER BY epoch) AS best_so_far,
       arg_max(accuracy, epoch) OVER run AS final_accuracy, max(accuracy) OVER run AS best_accuracy,
       arg_max(epoch = planned, epoch) OVER run AS finished
FROM epochs WINDOW run AS (PARTITION BY file_id)
