WITH split AS (
    SELECT row_number() OVER () AS row_id, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), keyed AS (
    SELECT *, coalesce(doc_id, 9223372036854775807) AS seniority,
           translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM (SELECT row_id, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split)
), judged AS (
    SELECT *, length(line_key) >= 10 AND seniority > min(seniority) OVER (PARTITION BY line_key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY row_id, doc_id
