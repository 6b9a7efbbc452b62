WITH reached AS (
    SELECT (x // 500 + east) * 500 AS node_x, (y // 500 + north) * 500 AS node_y,
        ((node_x - x) ** 2 + (node_y - y) ** 2) / 1e6 AS u
    FROM reports, range(-2, 4) AS e (east), range(-2, 4) AS n (north)
    WHERE has_position
)
SELECT node_x, node_y, count(*) AS incidents,
    sum((1 - u) ** 2) * 3 / (pi() * 1e6) * 27878400 AS density
FROM reached WHERE u < 1
GROUP BY node_x, node_y
