-- Each subject's epsilon over the orders that all its charges state.
WITH subjects AS (
    SELECT subject_id, count(DISTINCT charge_id) AS charges FROM privacy_ledger GROUP BY subject_id
), entries AS (
    SELECT subject_id, charge_id, rdp_order, max(rdp) AS rdp
    FROM (SELECT subject_id, charge_id, unnest(curve, recursive := true) FROM privacy_ledger)
    WHERE isfinite(rdp_order) AND rdp_order > 1 AND isfinite(rdp) AND rdp >= 0 GROUP BY ALL
), common AS (
    SELECT subject_id, rdp_order, sum(rdp) + ln(100000) / (rdp_order - 1) AS eps, count(*) AS charges
    FROM entries GROUP BY subject_id, rdp_order
)
SELECT subject_id, charges, count(rdp_order)::INT AS common_orders, min(eps) AS epsilon,
       first(rdp_order ORDER BY eps, rdp_order) AS best_order
FROM subjects LEFT JOIN common USING (subject_id, charges) GROUP BY subject_id, charges
