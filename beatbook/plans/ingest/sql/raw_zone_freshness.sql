WITH days AS (
    SELECT run_date, dataset, source_id,
        count(*) FILTER (started_at::DATE = run_date) AS attempts,
        count(*) FILTER (started_at::DATE = run_date AND NOT succeeded) AS failures,
        last(download_id ORDER BY started_at, download_id)
            FILTER (succeeded AND started_at::DATE <= run_date) AS download_id
    FROM downloads, (SELECT DISTINCT started_at::DATE AS run_date FROM downloads)
    GROUP BY ALL
),
copies AS (
    SELECT download_id, downloads.started_at::DATE AS started_on, count(line_id) AS line_count
    FROM downloads LEFT JOIN download_lines USING (download_id)
    GROUP BY ALL
)
SELECT days.*, line_count, (run_date - started_on)::INTEGER AS age_days
FROM days LEFT JOIN copies USING (download_id)
