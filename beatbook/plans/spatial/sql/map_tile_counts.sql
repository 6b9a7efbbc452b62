SELECT zoom::INTEGER AS zoom,
    least(floor(2 ** zoom * (lon + 180) / 360), 2 ** zoom - 1)::INTEGER AS tile_x,
    floor(2 ** zoom * (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2)::INTEGER
        AS tile_y,
    count(*) AS incidents, count(*) FILTER (is_arrest) AS arrests
FROM (
    SELECT lat, lon, is_arrest, unnest(range(10, 17)) AS zoom
    FROM reports WHERE has_point AND abs(lat) <= 85
)
GROUP BY ALL
