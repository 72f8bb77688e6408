SELECT
    round(100 * nullif(men, 0) / (men + women)) AS male,
    round(100 * nullif(women, 0) / (men + women)) AS female,
    format('{:.1f}%', male) AS male_pct,
    format('{:.1f}%', female) AS female_pct,
    'Male ' || male_pct || ' • Female ' || female_pct AS center_label
FROM (
    SELECT greatest(sum(arrivals_male), 0) AS men, greatest(sum(arrivals_female), 0) AS women
    FROM tallies
    WHERE year = 2020
)
WHERE men + women > 0
