-- The least noise that meets each target whatever the votes, and the queries that had less.
WITH labellings AS (
    SELECT labelling_id, count(*) AS queries, list(sigma) AS sigmas, unnest([1, 4, 8]::DOUBLE[]) AS target_eps
    FROM (SELECT DISTINCT * FROM saved_votes) GROUP BY labelling_id
), curves AS (
    SELECT *, unnest([i / 2 FOR i IN range(4, 40)] || [i / 5 FOR i IN range(100, 200)]
                     || [i / 2 FOR i IN range(80, 150)]
                     || [75 * pow(200 / 75, i / 19) FOR i IN range(20)]) AS best_order
    FROM labellings
), needs AS (
    SELECT *, sqrt(queries * best_order / (target_eps - ln(100000) / (best_order - 1))) AS needed_sigma
    FROM curves WHERE target_eps > ln(100000) / (best_order - 1)
    QUALIFY row_number() OVER (PARTITION BY labelling_id, target_eps ORDER BY needed_sigma, best_order) = 1
)
SELECT labelling_id, target_eps, queries, needed_sigma, best_order,
       len([s FOR s IN sigmas IF s < needed_sigma]) AS queries_below
FROM needs
