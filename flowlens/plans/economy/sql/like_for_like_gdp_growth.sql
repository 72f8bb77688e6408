SELECT
    r.quarter, count(*) AS states, sum(r.gdp) AS gdp, sum(p.gdp) AS previous_gdp,
    (sum(r.gdp) / nullif(sum(p.gdp), 0) - 1) * 100 AS growth_pct
FROM state_reports r JOIN state_reports p ON p.state = r.state AND p.quarter = r.quarter - INTERVAL 3 MONTH
GROUP BY r.quarter
