SELECT
    date, count(*) AS row_count,
    CASE WHEN date SIMILAR TO '\d{4}-\d\d-\d\d' AND date >= '0001' THEN try_cast(date AS DATE) END AS day
FROM visitor_arrivals
GROUP BY date
