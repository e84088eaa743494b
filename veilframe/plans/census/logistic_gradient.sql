-- The mean gradient of the logistic loss at fixed weights.
WITH examples AS (
    SELECT if(target = '>50K', 1, -1) AS y,
           [least(greatest(coalesce(v, 0), -3), 3)
            FOR v IN [1, (age::DOUBLE - 40) / 15, (education_num::DOUBLE - 10) / 3,
                      (hours_per_week::DOUBLE - 40) / 15, capital_gain / 5000]] AS x
    FROM census_people WHERE target IN ('>50K', '<=50K')
), entries AS (
    SELECT unnest(range(5))::INT AS dim,
           -y * unnest(x) / (1 + exp(y * list_dot_product(x, [-0.5, 0.5, 0.5, 0.5, 0.5]::DOUBLE[]))) AS entry
    FROM examples
)
SELECT dim, count(*) AS examples, avg(entry) AS gradient FROM entries GROUP BY dim
