WITH quarterly AS (
    SELECT state, quarter, sum(arrivals)::BIGINT AS total FROM state_tallies GROUP BY ALL
), calendar AS (
    SELECT
        state, total AS baseline,
        unnest(generate_series(DATE '2020-04-01', DATE '2023-10-01', INTERVAL 3 MONTH))::DATE AS quarter
    FROM quarterly q
    WHERE q.quarter = DATE '2020-01-01' AND total > 0
), paths AS (
    SELECT
        *, coalesce(total, 0) AS level,
        first_value(quarter) OVER (PARTITION BY state ORDER BY coalesce(total, 0), quarter) AS trough_quarter
    FROM calendar LEFT JOIN quarterly USING (state, quarter)
)
SELECT
    state, baseline, trough_quarter, min(level) AS trough_arrivals,
    min(quarter) FILTER (quarter >= trough_quarter AND level >= baseline) AS recovered_quarter
FROM paths
GROUP BY ALL
