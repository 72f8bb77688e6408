WITH RECURSIVE placed AS (
    SELECT poe, radians(lat) AS north, radians(long) AS east
    FROM located_points
    WHERE abs(lat) <= 90 AND abs(long) <= 180
), links AS (
    -- Five kilometres are less than a thousandth of a radian of latitude.
    SELECT a.poe AS one, b.poe AS other
    FROM placed a JOIN placed b ON b.north BETWEEN a.north - 0.001 AND a.north + 0.001
    WHERE 2 * 6371 * asin(sqrt(least(
        sin((a.north - b.north) / 2) ** 2 + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ** 2, 1
    ))) <= 5
), reached AS (
    SELECT poe, poe AS member FROM placed
    UNION
    SELECT poe, other FROM reached JOIN links ON member = one
)
SELECT poe, min(member) AS gateway, count(*) AS members, coalesce(sum(total), 0)::BIGINT AS gateway_arrivals
FROM reached LEFT JOIN (SELECT poe AS member, sum(arrivals) AS total FROM tallies GROUP BY ALL) USING (member)
GROUP BY poe
