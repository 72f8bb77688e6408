WITH cells AS (
    SELECT c.*, fields[list_position(headers, column_name)] AS cell
    FROM (SELECT DISTINCT file_id, dataset, unnest(headers) AS column_name FROM file_headers) c
    LEFT JOIN file_records r ON r.file_id = c.file_id AND well_formed
    WHERE column_name <> ''
), typed AS (
    SELECT file_id, dataset, column_name, count(cell) AS filled, CASE
        WHEN count(cell) = 0 THEN 'empty'
        WHEN bool_and(trim(cell, E' \t\r\n') SIMILAR TO '[+-]?\d{1,12}') THEN 'integer'
        WHEN bool_and(trim(cell, E' \t\r\n') SIMILAR TO '[+-]?\d{1,12}(\.\d+)?') THEN 'decimal'
        WHEN bool_and(cell SIMILAR TO '\d{4}-\d\d-\d\d' AND cell >= '0001')
            AND count(try_cast(cell AS DATE)) = count(cell) THEN 'date'
        ELSE 'string'
    END AS inferred_type
    FROM cells
    GROUP BY file_id, dataset, column_name
)
SELECT dataset, column_name, inferred_type, count(*) AS files, sum(filled)::BIGINT AS filled_values
FROM typed
GROUP BY ALL
