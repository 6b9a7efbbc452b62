SELECT area_numba, area_number, count(*) AS area_rows,
    (SELECT count(*) FROM numbered_areas b WHERE b.area_number = a.area_number) AS fan_out,
    (SELECT count(*) FROM incidents WHERE community_area = a.area_number) AS incident_rows,
    count(*) FILTER (area_num_1 IS DISTINCT FROM area_number) AS disagreeing_rows
FROM numbered_areas a
GROUP BY area_numba, area_number
