WITH cells AS (
    SELECT *
    FROM (SELECT source_id, COLUMNS(* EXCLUDE (row_no, source_id))::VARCHAR FROM incidents)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_id))))
),
tops AS (
    SELECT source_id, column_name, cell AS top_value, count(*) AS top_count
    FROM cells WHERE cell IS NOT NULL
    GROUP BY source_id, column_name, cell
    QUALIFY row_number() OVER (PARTITION BY source_id, column_name ORDER BY count(*) DESC, cell) = 1
)
SELECT source_id, column_name, count(*) AS total_rows,
    count(*) FILTER (cell IS NULL) AS null_rows,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_rows,
    count(DISTINCT cell) AS distinct_values, max(length(cell))::INTEGER AS max_length,
    top_value, coalesce(top_count, 0) AS top_rows
FROM cells LEFT JOIN tops USING (source_id, column_name)
GROUP BY source_id, column_name, top_value, top_count
