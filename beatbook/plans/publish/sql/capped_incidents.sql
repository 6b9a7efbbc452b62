SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY row_no) AS place,
    count(*) OVER (PARTITION BY source_id) AS source_rows
FROM incidents
QUALIFY place <= 300000
