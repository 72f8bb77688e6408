SELECT *, if(coalesce(trim(date, E' \t\r\n'), '') = '', 'missing', 'unparseable') AS reason
FROM visitor_arrivals
WHERE CASE WHEN date SIMILAR TO '\d{4}-\d\d-\d\d' AND date >= '0001' THEN try_cast(date AS DATE) END IS NULL
