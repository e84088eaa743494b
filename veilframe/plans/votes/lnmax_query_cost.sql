-- Each query's flip bound and Rényi cost under Laplace noisy max.
WITH gaps AS (
    SELECT DISTINCT query_id, 2 / sigma AS eps,
           [(list_max(votes) - v) / sigma FOR v IN list_reverse_sort(votes)[2:]] AS h
    FROM saved_votes
), flips AS (
    SELECT query_id, eps, least(ln(list_sum([(2 + g) * exp(h[1] - g) / 4 FOR g IN h])) - h[1], ln(0.9)) AS log_q,
           unnest([2, 4, 8, 16, 32, 64]::DOUBLE[]) AS rdp_order
    FROM gaps
), terms AS (
    SELECT *, log_q + eps * (rdp_order - 1) AS flipped,
           CASE WHEN exp(log_q + eps) + exp(log_q) <= 1
                THEN rdp_order * ln(1 - exp(log_q)) - (rdp_order - 1) * ln(1 - exp(log_q + eps)) END AS kept
    FROM flips
)
SELECT query_id, rdp_order, log_q,
       greatest(1e-9, least(eps, eps * eps * rdp_order / 2,
                            (greatest(kept, flipped) + ln(1 + exp(-abs(kept - flipped)))) / (rdp_order - 1))) AS rdp
FROM terms
