WITH attributes AS (
    SELECT primary_type, location_description, district_no AS district,
        (hour(occurred_at) // 6)::INTEGER AS day_quarter, is_arrest
    FROM reports
)
SELECT primary_type, location_description, district, day_quarter, count(*) AS incidents,
    count(*) FILTER (is_arrest) AS arrests,
    avg(is_arrest::INTEGER) / (SELECT nullif(avg(is_arrest::INTEGER), 0) FROM attributes) AS lift
FROM attributes
GROUP BY CUBE (primary_type, location_description, district, day_quarter)
HAVING grouping(primary_type, location_description, district, day_quarter) < 15
    AND (grouping(primary_type) = 1 OR primary_type IS NOT NULL)
    AND (grouping(location_description) = 1 OR location_description IS NOT NULL)
    AND (grouping(district) = 1 OR district IS NOT NULL)
    AND (grouping(day_quarter) = 1 OR day_quarter IS NOT NULL)
    AND count(*) >= 5 AND count(*) * 1000 >= (SELECT count(*) FROM attributes)
