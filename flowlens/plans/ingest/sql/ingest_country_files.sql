WITH located AS (
    SELECT
        *,
        coalesce(
            list_position(headers, 'continent_name'), list_position(headers, 'continent'),
            list_position(headers, 'continentname')
        ) AS continent_at,
        coalesce(
            list_position(headers, 'three_letter_country_code'), list_position(headers, 'alpha_3_code'),
            list_position(headers, 'iso3'), list_position(headers, 'three_lett')
        ) AS code_at,
        coalesce(
            list_position(headers, 'country_name'), list_position(headers, 'name'), list_position(headers, 'country_n')
        ) AS name_at
    FROM file_records
    WHERE dataset = 'countries' AND well_formed
)
SELECT
    file_id,
    record_no,
    fields[continent_at] AS continent_name,
    upper(trim(fields[code_at], E' \t\r\n')) AS three_letter_country_code,
    trim(regexp_extract(fields[name_at], '^[^,]*'), E' \t\r\n') AS country_name
FROM located
WHERE continent_at + code_at + name_at IS NOT NULL
