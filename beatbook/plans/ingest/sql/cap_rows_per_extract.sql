SELECT row_cap, row_no, source_id, id, place, greatest(source_rows - row_cap, 0) AS rows_cut
FROM (
    SELECT row_no, source_id, id, unnest([300000, 100]) AS row_cap,
        row_number() OVER (PARTITION BY source_id ORDER BY row_no) AS place,
        count(*) OVER (PARTITION BY source_id) AS source_rows
    FROM incidents
)
WHERE place <= row_cap
