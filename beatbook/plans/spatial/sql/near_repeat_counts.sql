WITH events AS (
    SELECT row_no, primary_type, x, y, occurred_on FROM first_reports WHERE has_position
),
pairs AS (
    SELECT a.primary_type, (a.x - b.x) ** 2 + (a.y - b.y) ** 2 AS square,
        abs(a.occurred_on - b.occurred_on) AS days_apart
    FROM events a JOIN events b ON a.primary_type = b.primary_type AND a.row_no < b.row_no
)
SELECT primary_type,
    CASE WHEN square = 0 THEN 0 WHEN square <= 400 * 400 THEN 400 ELSE 800 END AS max_feet,
    CASE WHEN days_apart = 0 THEN 0 WHEN days_apart <= 7 THEN 7 ELSE 14 END AS max_days,
    count(*) AS pairs
FROM pairs WHERE square <= 800 * 800 AND days_apart <= 14
GROUP BY ALL
