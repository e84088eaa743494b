-- The respondents who work fewer tenths of an hour than each threshold.
WITH hours AS (SELECT atothrs, count(DISTINCT rec_num) AS people FROM labour_survey GROUP BY atothrs)
SELECT threshold::INT AS threshold, coalesce(sum(people), 0)::BIGINT AS n
FROM range(990) AS thresholds (threshold) LEFT JOIN hours ON atothrs < threshold GROUP BY threshold
