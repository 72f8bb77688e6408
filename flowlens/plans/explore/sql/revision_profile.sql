SELECT column_name, counts[1] AS row_count, counts[1] - counts[2] AS null_count, counts[3] AS distinct_count
FROM (
    UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM arrival_revisions)
    ON COLUMNS(*) INTO NAME column_name VALUE counts
)
