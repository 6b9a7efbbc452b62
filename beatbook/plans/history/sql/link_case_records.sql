WITH RECURSIVE links AS (
    SELECT row_no AS a, min(row_no) OVER (PARTITION BY id) AS b FROM incidents WHERE id <> ''
    UNION
    SELECT row_no, min(row_no) OVER (PARTITION BY upper(trim(case_number, ' ')))
    FROM incidents WHERE regexp_matches(case_number, '\d')
),
reached (row_no, origin) AS (
    SELECT row_no, row_no FROM incidents
    UNION
    SELECT b, origin
    FROM reached JOIN (SELECT a, b FROM links UNION SELECT b, a FROM links) ON row_no = a
    WHERE origin < b
),
grouped AS (SELECT row_no, min(origin) AS group_row_no FROM reached GROUP BY row_no)
SELECT row_no, group_row_no, count(*) OVER (PARTITION BY group_row_no) AS group_rows,
    count(DISTINCT nullif(id, '')) OVER (PARTITION BY group_row_no) AS group_ids
FROM grouped JOIN incidents USING (row_no)
