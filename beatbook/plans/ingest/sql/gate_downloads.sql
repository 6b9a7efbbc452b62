SELECT download_id, dataset, source_id, line_count,
    max(line_count) FILTER (succeeded) OVER (
        PARTITION BY dataset, source_id ORDER BY started_at, download_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_max,
    CASE WHEN NOT succeeded THEN 'failed'
        WHEN line_count = 0 THEN 'empty'
        WHEN NOT has_header THEN 'wrong_header'
        WHEN line_count = 1 THEN 'header_only'
        WHEN line_count < earlier_max / 2 THEN 'shrunk'
        ELSE 'ok'
    END AS verdict,
    dataset = 'incidents' AND line_count - 1 >= 300000 AS at_cap
FROM measured_downloads
