WITH closures AS (
    SELECT poe, date + 1 AS closed_from
    FROM daily_loads SEMI JOIN entry_points USING (poe)
    WHERE arrivals > 0
    QUALIFY coalesce(lead(date) OVER (PARTITION BY poe ORDER BY date) - 1, (SELECT max(date) FROM tallies)) - date >= 30
), placed AS (
    SELECT poe, radians(lat) AS north, radians(long) AS east
    FROM located_points
    WHERE lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180
), near AS (
    SELECT a.poe, b.poe AS neighbour, 2 * 6371 * asin(least(1, sqrt(
        sin((a.north - b.north) / 2) ** 2 + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ** 2
    ))) AS distance_km
    FROM placed a JOIN placed b ON a.poe <> b.poe AND b.north BETWEEN a.north - 0.01 AND a.north + 0.01
), nation AS (
    SELECT
        closed_from,
        sum(if(date >= closed_from, arrivals, 0)) / nullif(sum(if(date < closed_from, arrivals, 0)), 0) AS trend
    FROM (SELECT DISTINCT closed_from FROM closures)
    JOIN (SELECT date, sum(arrivals) AS arrivals FROM tallies GROUP BY ALL)
        ON date BETWEEN closed_from - 28 AND closed_from + 27
    GROUP BY ALL
), spans AS (
    SELECT
        c.poe, closed_from, neighbour, distance_km,
        sum(if(date < closed_from, arrivals, 0))::BIGINT AS arrivals_before,
        sum(if(date >= closed_from, arrivals, 0))::BIGINT AS arrivals_during
    FROM closures c
    JOIN near USING (poe)
    JOIN daily_loads d ON d.poe = neighbour AND date BETWEEN closed_from - 28 AND closed_from + 27
    WHERE distance_km <= 50
    GROUP BY ALL
)
SELECT spans.*, arrivals_before * trend AS expected_arrivals, arrivals_during - expected_arrivals AS gain
FROM spans JOIN nation USING (closed_from)
