SELECT row_no, id, lag(row_no) OVER series AS earlier_row_no, lag(id) OVER series AS earlier_id,
    date_diff('second', lag(occurred_at) OVER series, occurred_at) AS gap_seconds,
    coalesce(case_number = lag(case_number) OVER series, false) AS same_case
FROM first_reports
WHERE block_name IS NOT NULL AND iucr IS NOT NULL AND occurred_at IS NOT NULL
WINDOW series AS (PARTITION BY block_name, iucr ORDER BY occurred_at, row_no)
QUALIFY gap_seconds <= 3600
