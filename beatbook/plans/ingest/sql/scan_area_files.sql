SELECT f[1] AS the_geom, f[2] AS "PERIMETER", f[3] AS "AREA", f[4] AS "COMAREA",
    f[5] AS "COMAREA_ID", f[6] AS "AREA_NUMBA", f[7] AS "COMMUNITY",
    try_cast(regexp_extract(f[8], '^[+-]?\d+$') AS INTEGER) AS "AREA_NUM_1",
    f[9] AS "SHAPE_AREA", f[10] AS "SHAPE_LEN"
FROM delivered_fields WHERE trim(line_text, ' ') <> '' AND dataset = 'areas'
