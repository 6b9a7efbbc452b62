SELECT district_no AS district, count(*) AS incidents, count(*) FILTER (is_arrest) AS arrests,
    sum(city_rate) AS expected_arrests, arrests / nullif(expected_arrests, 0) AS arrest_ratio
FROM (
    SELECT *,
        avg(is_arrest::INTEGER) OVER (PARTITION BY primary_type, location_description) AS city_rate
    FROM reports WHERE lower(arrest) IN ('true', 'false')
)
GROUP BY district_no
