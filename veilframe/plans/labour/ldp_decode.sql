-- Unbiased occupation counts per province from the valid randomized reports.
WITH valid AS (
    SELECT DISTINCT * FROM ldp_reports WHERE len(bits) = 44 AND len([b FOR b IN bits IF b IN (0, 1)]) = 44
)
SELECT prov, slot, count(*) AS reports, sum(b)::BIGINT AS ones, round((sum(b) - 0.05 * count(*)) / 0.9, 6) AS estimate
FROM (SELECT prov, unnest(range(44))::INT AS slot, unnest(bits) AS b FROM valid) GROUP BY prov, slot
