-- Each labelling's data-independent epsilon over the 226 orders.
WITH labellings AS (
    SELECT labelling_id, count(*) AS queries, sum(1 / (sigma * sigma)) AS cost
    FROM (SELECT DISTINCT * FROM saved_votes) GROUP BY labelling_id
), curves AS (
    SELECT *, unnest([i / 2 FOR i IN range(4, 40)] || [i / 5 FOR i IN range(100, 200)]
                     || [i / 2 FOR i IN range(80, 150)]
                     || [75 * pow(200 / 75, i / 19) FOR i IN range(20)]) AS rdp_order
    FROM labellings
)
SELECT labelling_id, queries, cost * rdp_order + ln(100000) / (rdp_order - 1) AS epsilon, rdp_order AS best_order
FROM curves QUALIFY row_number() OVER (PARTITION BY labelling_id ORDER BY epsilon, rdp_order) = 1
