SELECT poe, country, date, revision_id, issued_at, op = 'delete' AS deleted, if(op = 'set', arrivals, NULL) AS arrivals
FROM winning_revisions
