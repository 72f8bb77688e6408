WITH output AS (
    SELECT state, sector, quarter, sum(value) AS total
    FROM state_figures SEMI JOIN tourism_sectors USING (sector)
    GROUP BY ALL
), visitors AS (
    SELECT state, quarter, sum(arrivals) AS total FROM state_tallies GROUP BY ALL
)
SELECT
    state, sector, date_diff('quarter', v.quarter, o.quarter)::INT AS lag_quarters, count(*)::INT AS pairs,
    CASE WHEN count(DISTINCT o.total) > 1 AND count(DISTINCT v.total) > 1 THEN corr(o.total, v.total) END AS correlation
FROM output o JOIN visitors v USING (state)
WHERE lag_quarters BETWEEN 0 AND 2
GROUP BY ALL
HAVING count(*) >= 3
