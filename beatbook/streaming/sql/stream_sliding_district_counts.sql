SELECT time_bucket(INTERVAL 6 HOUR, received_at) - to_hours(earlier) AS window_start,
    district_no AS district, count(*) AS messages, count(*) FILTER (is_domestic) AS domestic_cases
FROM (SELECT received_at, district_no, is_domestic, unnest([0, 6, 12, 18]) AS earlier FROM messages)
GROUP BY ALL
