SELECT primary_type, h::INTEGER AS hour_of_day,
    count(*) FILTER (hour(occurred_at) = h AND isodow(occurred_at) = 1) AS monday,
    count(*) FILTER (hour(occurred_at) = h AND isodow(occurred_at) = 2) AS tuesday,
    count(*) FILTER (hour(occurred_at) = h AND isodow(occurred_at) = 3) AS wednesday,
    count(*) FILTER (hour(occurred_at) = h AND isodow(occurred_at) = 4) AS thursday,
    count(*) FILTER (hour(occurred_at) = h AND isodow(occurred_at) = 5) AS friday,
    count(*) FILTER (hour(occurred_at) = h AND isodow(occurred_at) = 6) AS saturday,
    count(*) FILTER (hour(occurred_at) = h AND isodow(occurred_at) = 7) AS sunday
FROM (SELECT primary_type, occurred_at, unnest(range(24)) AS h FROM reports)
WHERE occurred_at IS NOT NULL
GROUP BY primary_type, h
