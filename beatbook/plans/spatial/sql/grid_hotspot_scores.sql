WITH cells AS (
    SELECT (x // 1000)::INTEGER AS cell_x, (y // 1000)::INTEGER AS cell_y, count(*) AS n
    FROM reports WHERE has_position
    GROUP BY ALL
),
city AS (SELECT count(*) AS cell_count, avg(n) AS m, stddev_pop(n) AS s FROM cells),
neighborhoods AS (
    SELECT a.cell_x, a.cell_y, a.n AS incidents, count(*)::INTEGER AS near_cells,
        sum(b.n)::BIGINT AS near_incidents
    FROM cells a JOIN cells b ON b.cell_x BETWEEN a.cell_x - 1 AND a.cell_x + 1
        AND b.cell_y BETWEEN a.cell_y - 1 AND a.cell_y + 1
    GROUP BY ALL
)
SELECT neighborhoods.*,
    CASE WHEN s > 0 AND near_cells < cell_count THEN (near_incidents - m * near_cells)
        / (s * sqrt(near_cells * (cell_count - near_cells) / (cell_count - 1))) END AS z_score
FROM neighborhoods, city
