-- The cleaned views of the input tables on which the SQL form of every job builds, in DuckDB's dialect.
WITH parsed_arrivals AS NOT MATERIALIZED (
    SELECT
        poe,
        country AS raw_country,
        nullif(upper(trim(country, E' \t\r\n')), '') AS country,
        CASE WHEN date SIMILAR TO '\d{4}-\d\d-\d\d' AND date >= '0001' THEN try_cast(date AS DATE) END AS date,
        regexp_extract(
            trim(COLUMNS('^(arrivals.*)$'), E' \t\r\n'), '^([+-]?\d{1,12})(\.\d+)?$', 1
        ).nullif('')::BIGINT AS '\1',
        received_at
    FROM visitor_arrivals
),
tallies AS NOT MATERIALIZED (
    SELECT
        poe, raw_country, country, date, received_at,
        year(date)::INT AS year,
        date_trunc('quarter', date)::DATE AS quarter,
        date_trunc('month', date)::DATE AS month,
        coalesce(arrivals, 0) AS arrivals,
        coalesce(arrivals_male, 0) AS arrivals_male,
        coalesce(arrivals_female, 0) AS arrivals_female
    FROM parsed_arrivals
    WHERE date IS NOT NULL
),
route_tallies AS NOT MATERIALIZED (
    SELECT * FROM tallies WHERE poe IS NOT NULL AND country IS NOT NULL
),
state_tallies AS NOT MATERIALIZED (
    SELECT tallies.*, state, type FROM tallies JOIN entry_points USING (poe) WHERE state IS NOT NULL
),
daily_loads AS NOT MATERIALIZED (
    SELECT poe, date, sum(arrivals)::BIGINT AS arrivals FROM tallies WHERE poe IS NOT NULL GROUP BY ALL
),
-- NaN is found as text, because DuckDB answers numeric tests from Parquet statistics, which leave NaN out.
located_points AS NOT MATERIALIZED (
    SELECT * FROM entry_points WHERE NOT contains(lat || ' ' || long, 'nan')
),
country_listings AS NOT MATERIALIZED (
    SELECT
        upper(trim(three_letter_country_code, E' \t\r\n')) AS country,
        continent_name,
        country_name,
        CASE WHEN country_name IS NOT NULL THEN trim(split_part(country_name, ',', 1), E' \t\r\n') END AS short_name
    FROM countries
),
flows AS NOT MATERIALIZED (
    SELECT state_tallies.*, coalesce(continent_name, 'Other') AS region, coalesce(short_name, country) AS country_label
    FROM state_tallies LEFT JOIN country_listings USING (country)
    WHERE country IS NOT NULL
),
mode_bars AS NOT MATERIALIZED (
    SELECT *, sum(total) OVER (PARTITION BY country_label, super_region)::BIGINT AS total_country
    FROM (
        SELECT
            left(flows.country_label, 15) AS country_label,
            CASE
                WHEN contains(flows.region, 'Asia') OR flows.region = 'ASEAN' THEN 'Asia'
                WHEN flows.region = 'Europe' THEN 'Europe'
                ELSE 'Others'
            END AS super_region,
            type,
            sum(arrivals)::BIGINT AS total
        FROM flows
        GROUP BY 1, 2, 3
    )
),
parsed_gdp AS NOT MATERIALIZED (
    SELECT
        series, sector, state,
        trim(sector, E' \t\r\n') AS trimmed_sector,
        CASE WHEN date SIMILAR TO '\d{4}-\d\d-\d\d' AND date >= '0001' THEN try_cast(date AS DATE) END AS date,
        regexp_extract(trim(value, E' \t\r\n'), '^[+-]?\d{1,12}(\.\d+)?$').nullif('')::DECIMAL(20, 3) AS value
    FROM gdp_quarterly
),
gdp_figures AS NOT MATERIALIZED (
    SELECT *, year(date)::INT AS year, date_trunc('quarter', date)::DATE AS quarter
    FROM parsed_gdp
    WHERE date IS NOT NULL
),
headline_figures AS NOT MATERIALIZED (
    SELECT state, year, quarter, coalesce(value, 0) AS value FROM gdp_figures WHERE series = 'abs' AND sector = 'p0'
),
state_figures AS NOT MATERIALIZED (
    SELECT * FROM gdp_figures WHERE series = 'abs' AND value IS NOT NULL AND state IS NOT NULL
),
state_reports AS NOT MATERIALIZED (
    SELECT state, quarter, avg(value) AS gdp FROM state_figures WHERE sector = 'p0' GROUP BY ALL
),
sector_years AS NOT MATERIALIZED (
    SELECT year, sector, desc_en, sum(value) AS value
    FROM gdp_figures JOIN tourism_sectors USING (sector)
    WHERE year BETWEEN 2020 AND 2023 AND value IS NOT NULL AND desc_en IS NOT NULL
    GROUP BY ALL
),
national_quarters AS NOT MATERIALIZED (
    SELECT quarter, year(quarter)::INT AS year, gdp, tourist_arrivals
    FROM (SELECT quarter, sum(value)::DOUBLE AS gdp FROM headline_figures GROUP BY ALL)
    JOIN (SELECT quarter, sum(arrivals)::BIGINT AS tourist_arrivals FROM tallies GROUP BY ALL) USING (quarter)
),
state_quarters AS NOT MATERIALIZED (
    SELECT state, quarter, gdp, tourist_arrivals
    FROM (SELECT state, quarter, sum(value)::DOUBLE AS gdp FROM headline_figures GROUP BY ALL)
    JOIN (SELECT state, quarter, sum(arrivals)::BIGINT AS tourist_arrivals FROM state_tallies GROUP BY ALL)
        USING (state, quarter)
),
usable_revisions AS NOT MATERIALIZED (
    SELECT DISTINCT *
    FROM (
        SELECT
            revision_id, issued_at, op, poe,
            nullif(upper(trim(country, E' \t\r\n')), '') AS country,
            CASE WHEN date SIMILAR TO '\d{4}-\d\d-\d\d' AND date >= '0001' THEN try_cast(date AS DATE) END AS date,
            coalesce(regexp_extract(
                trim(COLUMNS('^(arrivals.*)$'), E' \t\r\n'), '^([+-]?\d{1,12})(\.\d+)?$', 1
            ).nullif('')::BIGINT, 0) AS '\1'
        FROM arrival_revisions
    )
    WHERE op IN ('set', 'delete') AND poe IS NOT NULL AND country IS NOT NULL AND date IS NOT NULL
),
winning_revisions AS NOT MATERIALIZED (
    SELECT * FROM usable_revisions
    QUALIFY row_number() OVER (PARTITION BY poe, country, date ORDER BY issued_at DESC, revision_id DESC) = 1
),
-- One edit leaves the first two or the last two characters alone, unless the text is very short.
similar_names AS MATERIALIZED (
    SELECT *
    FROM (
        SELECT poe, lower(trim(poe, E' \t\r\n')) AS a
        FROM (SELECT poe FROM visitor_arrivals UNION SELECT poe FROM arrival_revisions)
        ANTI JOIN entry_points USING (poe)
    )
    JOIN (SELECT poe AS suggestion, lower(trim(poe, E' \t\r\n')) AS b FROM entry_points)
        ON length(b) BETWEEN length(a) - 1 AND length(a) + 1
    WHERE length(a) < 5 OR left(a, 2) = left(b, 2) OR right(a, 2) = right(b, 2)
),
-- levenshtein() counts bytes, so the edit is spelt out: cut at most one character from each at one place.
name_repairs AS NOT MATERIALIZED (
    SELECT poe, suggestion, (a <> b)::INT AS distance
    FROM similar_names
    WHERE list_bool_or([
        left(a, cut) = left(b, cut)
            AND substr(a, cut + 1 + (length(a) >= length(b))::INT) = substr(b, cut + 1 + (length(b) >= length(a))::INT)
        FOR cut IN range(least(length(a), length(b)) + 1)
    ])
    QUALIFY row_number() OVER (PARTITION BY poe ORDER BY distance, suggestion) = 1
),
-- A line is well quoted if its fields, each with the comma before it, make up the whole line.
file_lines AS (
    SELECT file_id, dataset, record_no, CASE WHEN array_to_string(pieces, '') = ',' || line THEN [
        nullif(if(starts_with(piece, ',"'), replace(piece[3:-2], '""', '"'), piece[2:]), '') FOR piece IN pieces
    ] END AS fields
    FROM (
        SELECT *, regexp_extract_all(',' || line, ',("([^"]|"")*"|[^",][^,]*|)') AS pieces
        FROM (
            SELECT file_id, dataset, unnest(lines) AS line, (generate_subscripts(lines, 1) - 1)::INT AS record_no
            FROM (
                SELECT file_id, dataset, [
                    line FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')
                    IF line <> ''
                ] AS lines
                FROM source_files
            )
        )
    )
),
file_headers AS NOT MATERIALIZED (
    SELECT file_id, dataset, [lower(trim(coalesce(name, ''), E' \t\r\n')) FOR name IN coalesce(fields, [])] AS headers
    FROM file_lines
    WHERE record_no = 0
),
file_records AS NOT MATERIALIZED (
    SELECT *, coalesce(len(fields) = len(headers), false) AS well_formed
    FROM file_lines JOIN file_headers USING (file_id, dataset)
    WHERE record_no > 0
),
delivered_tallies AS NOT MATERIALIZED (
    SELECT
        file_id,
        record_no,
        fields[list_position(headers, 'poe')] AS poe,
        nullif(upper(trim(fields[list_position(headers, 'country')], E' \t\r\n')), '') AS country,
        fields[list_position(headers, 'date')] AS date_text,
        try_cast(date_text AS DATE) AS date,
        [
            CASE WHEN list_contains(headers, name) THEN coalesce(regexp_extract(
                trim(fields[list_position(headers, name)], E' \t\r\n'), '^([+-]?\d{1,12})(\.\d+)?$', 1
            ).nullif('')::BIGINT, 0) END
            FOR name IN ['arrivals', 'arrivals_male', 'arrivals_female']
        ] AS counts
    FROM file_records
    WHERE dataset = 'arrivals' AND well_formed AND list_has_all(headers, ['poe', 'country', 'date', 'arrivals'])
        AND date_text SIMILAR TO '\d{4}-\d\d-\d\d' AND date_text >= '0001' AND date IS NOT NULL
),
delivered_gdp AS NOT MATERIALIZED (
    SELECT
        file_id,
        record_no,
        fields[list_position(headers, 'series')] AS series,
        date_trunc('quarter', try_cast(date AS DATE))::DATE AS quarter,
        trim(fields[list_position(headers, 'sector')], E' \t\r\n') AS sector,
        try_cast(amount AS DECIMAL(20, 3)) AS value,
        fields[list_position(headers, 'state')] AS state
    FROM (
        SELECT
            *,
            fields[list_position(headers, 'date')] AS date,
            trim(fields[list_position(headers, 'value')], E' \t\r\n') AS amount
        FROM file_records
        WHERE dataset = 'gdp' AND well_formed AND list_has_all(headers, ['series', 'date', 'sector', 'value'])
    )
    WHERE date SIMILAR TO '\d{4}-\d\d-\d\d' AND date >= '0001' AND try_cast(date AS DATE) IS NOT NULL
        AND amount SIMILAR TO '[+-]?\d{1,12}(\.\d+)?'
        AND (NOT list_contains(headers, 'method') OR fields[list_position(headers, 'method')] = 'production')
)
