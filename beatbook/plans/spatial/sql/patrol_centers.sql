WITH RECURSIVE spots AS (SELECT x, y, count(*) AS n FROM reports WHERE has_position GROUP BY ALL),
centers (step, center_no, cx, cy) AS (
    SELECT 0, row_number() OVER (ORDER BY n DESC, x, y) AS center_no, x::DOUBLE, y::DOUBLE
    FROM spots QUALIFY center_no <= 12
    UNION ALL
    SELECT step + 1, center_no,
        coalesce(sum(x * n) FILTER (is_nearest) / sum(n) FILTER (is_nearest), cx),
        coalesce(sum(y * n) FILTER (is_nearest) / sum(n) FILTER (is_nearest), cy)
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY x, y ORDER BY (x - cx) ** 2 + (y - cy) ** 2, center_no) = 1 AS is_nearest
        FROM centers, spots WHERE step < 10
    )
    GROUP BY step, center_no, cx, cy
),
served AS (
    SELECT x, y, n, first(center_no ORDER BY (x - cx) ** 2 + (y - cy) ** 2, center_no) AS center_no
    FROM centers, spots WHERE step = 9
    GROUP BY x, y, n
)
SELECT center_no::INTEGER AS center_no, cx AS center_x, cy AS center_y,
    coalesce(sum(n), 0)::BIGINT AS incidents,
    sum(n * sqrt((x - cx) ** 2 + (y - cy) ** 2)) / sum(n) AS mean_feet
FROM centers LEFT JOIN served USING (center_no) WHERE step = 10
GROUP BY center_no, cx, cy
