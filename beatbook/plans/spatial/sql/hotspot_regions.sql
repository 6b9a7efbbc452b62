WITH RECURSIVE cells AS (
    SELECT (x // 1000)::INTEGER AS cell_x, (y // 1000)::INTEGER AS cell_y, count(*) AS n
    FROM reports WHERE has_position
    GROUP BY ALL
),
hot AS (
    SELECT *, row_number() OVER (ORDER BY cell_x, cell_y) AS node
    FROM cells WHERE n >= 2 * (SELECT avg(n) FROM cells)
),
touching AS (
    SELECT p.node AS a, q.node AS b
    FROM hot p JOIN hot q ON abs(p.cell_x - q.cell_x) <= 1 AND abs(p.cell_y - q.cell_y) <= 1
),
reached (node, origin) AS (
    SELECT node, node FROM hot
    UNION
    SELECT b, origin FROM reached JOIN touching ON node = a WHERE origin < b
),
members AS (SELECT node, min(origin) AS region FROM reached GROUP BY node)
SELECT hot.cell_x, hot.cell_y, hot.n AS incidents, head.cell_x AS region_x, head.cell_y AS region_y,
    count(*) OVER (PARTITION BY members.region) AS region_cells,
    (sum(hot.n) OVER (PARTITION BY members.region))::BIGINT AS region_incidents
FROM hot JOIN members USING (node) JOIN hot head ON head.node = members.region
