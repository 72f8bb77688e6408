SELECT state, date_trunc('quarter', day)::DATE AS quarter, count(*) AS row_count
FROM (
    SELECT state, CASE WHEN date SIMILAR TO '\d{4}-\d\d-\d\d' AND date >= '0001' THEN try_cast(date AS DATE) END AS day
    FROM gdp_quarterly
)
GROUP BY ALL
