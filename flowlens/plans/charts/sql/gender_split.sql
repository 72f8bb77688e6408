SELECT *, round(100 * total / grand_total) AS pct, format('{:.1f}%', pct) AS pct_label
FROM (
    SELECT *, sum(total) OVER ()::BIGINT AS grand_total
    FROM (
        SELECT 'Male' AS gender, sum(arrivals_male)::BIGINT AS total FROM tallies WHERE year = 2020
        UNION ALL
        SELECT 'Female', sum(arrivals_female)::BIGINT FROM tallies WHERE year = 2020
    )
    WHERE total > 0
)
