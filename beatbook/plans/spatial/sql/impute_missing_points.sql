WITH medians AS (
    SELECT block_name, count(*) AS n, median(lat) AS middle_lat, median(lon) AS middle_lon
    FROM reports WHERE has_point
    GROUP BY block_name
)
SELECT row_no, coalesce(n, 0) AS donors, middle_lat AS latitude, middle_lon AS longitude
FROM reports LEFT JOIN medians USING (block_name)
WHERE NOT has_point
