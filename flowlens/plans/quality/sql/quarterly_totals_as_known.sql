SELECT *, known_arrivals / nullif(final_arrivals, 0) * 100 AS known_pct
FROM (
    SELECT
        state, quarter, days_after,
        sum(if(known, arrivals, 0))::BIGINT AS known_arrivals,
        sum(arrivals)::BIGINT AS final_arrivals,
        count(*) FILTER (NOT known) AS late_rows
    FROM (
        SELECT *, received_at::DATE <= last_day(quarter + INTERVAL 2 MONTH) + days_after AS known
        FROM (SELECT *, unnest([7, 30, 90]) AS days_after FROM state_tallies)
    )
    GROUP BY ALL
)
