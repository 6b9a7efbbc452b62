WITH dated AS (
    SELECT *, max(occurred_on) OVER () AS as_of FROM reports WHERE occurred_on IS NOT NULL
)
SELECT district_no AS district, primary_type, as_of,
    count(*) FILTER (as_of - occurred_on < 7) AS last_7,
    count(*) FILTER (as_of - occurred_on < 28) AS last_28,
    count(*) FILTER (as_of - occurred_on BETWEEN 28 AND 55) AS previous_28,
    count(*) FILTER (year(occurred_on) = year(as_of)) AS year_to_date,
    count(*) FILTER (year(occurred_on) = year(as_of) - 1 AND occurred_on <= as_of - INTERVAL 1 YEAR)
        AS previous_year_to_date
FROM dated
GROUP BY district_no, primary_type, as_of
