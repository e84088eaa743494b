-- Each subject's epsilon up to each day on which it was charged, once all charges have arrived.
WITH days AS (
    SELECT subject_id, charged_at::DATE AS charge_date, count(DISTINCT charge_id) AS today
    FROM privacy_ledger GROUP BY ALL
), so_far AS (
    SELECT subject_id, charge_date, (sum(today) OVER (PARTITION BY subject_id ORDER BY charge_date))::BIGINT AS charges
    FROM days
), entries AS (
    SELECT subject_id, charge_id, charged_at, rdp_order, max(rdp) AS rdp
    FROM (SELECT subject_id, charge_id, charged_at, unnest(curve, recursive := true) FROM privacy_ledger)
    WHERE isfinite(rdp_order) AND rdp_order > 1 AND isfinite(rdp) AND rdp >= 0 GROUP BY ALL
), common AS (
    SELECT subject_id, charge_date, sum(rdp) + ln(100000) / (rdp_order - 1) AS eps, count(*) AS charges
    FROM days JOIN entries USING (subject_id) WHERE charged_at::DATE <= charge_date
    GROUP BY subject_id, charge_date, rdp_order
)
SELECT subject_id, charge_date, charges, min(eps) AS epsilon, coalesce(min(eps) > 8, true) AS over_budget
FROM so_far LEFT JOIN common USING (subject_id, charge_date, charges) GROUP BY 1, 2, 3
