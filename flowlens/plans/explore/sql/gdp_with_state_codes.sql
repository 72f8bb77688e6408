SELECT state, quarter, series, sector, value, abb, iso
FROM gdp_figures LEFT JOIN (
    SELECT * FROM entry_points
    QUALIFY row_number() OVER (PARTITION BY state ORDER BY abb DESC NULLS LAST, iso DESC NULLS LAST) = 1
) USING (state)
