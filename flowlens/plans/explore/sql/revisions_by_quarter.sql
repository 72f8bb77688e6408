SELECT poe, year(day) || 'Q' || quarter(day) AS qtr, count(*) AS row_count
FROM (
    SELECT poe, CASE WHEN date SIMILAR TO '\d{4}-\d\d-\d\d' AND date >= '0001' THEN try_cast(date AS DATE) END AS day
    FROM arrival_revisions
)
GROUP BY ALL
