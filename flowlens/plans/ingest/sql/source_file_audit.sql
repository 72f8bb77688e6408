WITH counts AS (
    SELECT
        file_id,
        count(*) AS seen,
        count(*) FILTER (NOT well_formed) AS broken,
        count(*) FILTER (
            well_formed AND date IS NOT NULL
            AND NOT (date SIMILAR TO '\d{4}-\d\d-\d\d' AND date >= '0001' AND try_cast(date AS DATE) IS NOT NULL)
        ) AS misdated
    FROM (SELECT *, fields[list_position(headers, 'date')] AS date FROM file_records)
    GROUP BY ALL
)
SELECT
    file_id,
    dataset,
    CASE WHEN headers IS NOT NULL THEN coalesce(array_to_string(headers, ','), '') END AS header,
    coalesce(seen, 0) AS records,
    coalesce(broken, 0) AS malformed,
    coalesce(misdated, 0) AS bad_dates,
    content IS NOT NULL AND file_id > min(file_id) OVER (PARTITION BY file_name, content) AS resent,
    records > 0 AND malformed = 0 AND bad_dates = 0 AS strict_ok
FROM source_files LEFT JOIN file_headers USING (file_id, dataset) LEFT JOIN counts USING (file_id)
