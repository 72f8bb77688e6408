SELECT
    poe, raw_country AS country, date, arrivals,
    received_at::DATE AS received_on, (received_on - date)::INT AS delay_days
FROM tallies
