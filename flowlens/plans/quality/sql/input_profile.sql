WITH profiles AS (
    SELECT
        'visitor_arrivals' AS table_name,
        [count(*), count(COLUMNS(* EXCLUDE received_at)), count(DISTINCT COLUMNS(* EXCLUDE received_at))]
    FROM visitor_arrivals
    UNION ALL BY NAME
    SELECT 'gdp_quarterly' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM gdp_quarterly
    UNION ALL BY NAME
    SELECT 'tourism_sectors' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM tourism_sectors
)
SELECT
    table_name, column_name, counts[1] AS row_count, counts[1] - counts[2] AS null_count, counts[3] AS distinct_count
FROM (UNPIVOT profiles ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE counts)
