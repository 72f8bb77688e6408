SELECT state, quarter_end, day = quarter_end AS dated_at_end, count(*) AS row_count
FROM (
    SELECT
        state,
        CASE WHEN date SIMILAR TO '\d{4}-\d\d-\d\d' AND date >= '0001' THEN try_cast(date AS DATE) END AS day,
        last_day(date_trunc('quarter', day) + INTERVAL 2 MONTH) AS quarter_end
    FROM gdp_quarterly
)
GROUP BY ALL
