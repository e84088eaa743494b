-- Per month, the respondents who work fewer whole hours than each threshold.
WITH hours AS (
    SELECT survyear, survmnth, floor(atothrs / 10) AS whole, count(DISTINCT rec_num) AS people
    FROM labour_survey GROUP BY ALL
)
SELECT survyear, survmnth, threshold, sum(if(whole < threshold, people, 0))::BIGINT AS n
FROM (SELECT *, unnest(range(99))::INT AS threshold FROM hours) GROUP BY ALL
