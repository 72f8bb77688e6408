WITH monthly AS (
    SELECT poe, month, sum(arrivals)::BIGINT AS total FROM tallies WHERE poe IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT poe, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM monthly
    GROUP BY poe
)
SELECT
    poe, month, coalesce(total, 0) AS arrivals, total IS NULL AS filled,
    (arrivals / nullif(lag(total) OVER w, 0) - 1) * 100 AS mom_pct,
    (arrivals / nullif(lag(total, 12) OVER w, 0) - 1) * 100 AS yoy_pct
FROM calendar LEFT JOIN monthly USING (poe, month)
WINDOW w AS (PARTITION BY poe ORDER BY month)
