WITH calendar AS (
    SELECT state, unnest(generate_series(opens, closes, INTERVAL 3 MONTH))::DATE AS quarter
    FROM (SELECT DISTINCT state, min(quarter) OVER () AS opens, max(quarter) OVER () AS closes FROM state_reports)
)
SELECT
    c.state,
    c.quarter,
    coalesce(
        p.gdp + (n.gdp - p.gdp) * date_diff('month', p.quarter, c.quarter) / date_diff('month', p.quarter, n.quarter),
        p.gdp,
        n.gdp
    ) AS estimated_gdp,
    p.gdp + n.gdp IS NOT NULL AS interpolated
FROM (SELECT * FROM calendar ANTI JOIN state_reports USING (state, quarter)) c
ASOF LEFT JOIN state_reports p ON p.state = c.state AND p.quarter < c.quarter
ASOF LEFT JOIN state_reports n ON n.state = c.state AND n.quarter > c.quarter
