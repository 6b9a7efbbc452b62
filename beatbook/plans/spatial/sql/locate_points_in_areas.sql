WITH polygons AS (
    SELECT DISTINCT area_number, unnest(regexp_split_to_array(the_geom, '\)\s*\)\s*,')) AS polygon
    FROM numbered_areas
    WHERE area_number IS NOT NULL AND regexp_full_match(
        regexp_replace(regexp_replace(upper(the_geom), '[-+.\d][-+.\dE]*\s+[-+.\d][-+.\dE]*', 'P', 'g'),
            '\s', '', 'g'),
        'MULTIPOLYGON\((,?\((,?\(P(,P)*\))+\))+\)')
),
rings AS (
    SELECT area_number, polygon_no, generate_subscripts(texts, 1) AS ring_no,
        regexp_extract_all(unnest(texts), '[-+.\d][-+.\dEe]*')::DOUBLE[] AS v
    FROM (
        SELECT *, row_number() OVER () AS polygon_no, regexp_split_to_array(polygon, '\)\s*,') AS texts
        FROM polygons
    )
),
edges AS (
    SELECT area_number, polygon_no, ring_no, unnest([
        {x1: v[i], y1: v[i + 1], x2: v[(i + 1) % len(v) + 1], y2: v[(i + 1) % len(v) + 2]}
        FOR i IN range(1, len(v), 2)], recursive := true)
    FROM rings
),
points AS (SELECT row_no, community_area, lon, lat FROM reports WHERE has_point),
enclosed AS (
    SELECT row_no, area_number, polygon_no, ring_no
    FROM points JOIN edges ON lat >= least(y1, y2) AND lat < greatest(y1, y2)
    WHERE lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)
    GROUP BY ALL HAVING count(*) % 2 = 1
),
contained AS (
    SELECT row_no, area_number FROM enclosed
    GROUP BY row_no, area_number, polygon_no HAVING max(ring_no) = 1
)
SELECT row_no, community_area, min(area_number) AS located_area,
    CASE WHEN located_area IS NULL THEN 'outside' WHEN community_area IS NULL THEN 'filled'
        WHEN located_area = community_area THEN 'agrees' ELSE 'differs' END AS outcome
FROM points LEFT JOIN contained USING (row_no)
GROUP BY row_no, community_area
