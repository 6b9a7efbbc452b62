WITH sizes AS (
    SELECT area_number, min(community) AS community,
        sum(DISTINCT square_feet) FILTER (square_feet > 0) / 27878400 AS square_miles
    FROM (
        SELECT *, try_cast(regexp_extract(shape_area, '^-?\d+(\.\d+)?$') AS DOUBLE) AS square_feet
        FROM numbered_areas WHERE area_number IS NOT NULL
    )
    GROUP BY area_number
)
SELECT area_number, community, square_miles, count(DISTINCT id) AS incident_ids,
    count(DISTINCT id) / square_miles AS per_square_mile
FROM sizes LEFT JOIN incidents ON community_area = area_number
GROUP BY area_number, community, square_miles
