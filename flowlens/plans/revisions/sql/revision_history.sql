SELECT
    revision_id, poe, country, date, op,
    (row_number() OVER w)::INT AS version,
    if(op = 'set', arrivals, NULL) AS arrivals,
    issued_at AS valid_from,
    lead(issued_at) OVER w AS valid_to,
    op = 'set' AND valid_to IS NULL AS is_current
FROM usable_revisions
WINDOW w AS (PARTITION BY poe, country, date ORDER BY issued_at, revision_id)
