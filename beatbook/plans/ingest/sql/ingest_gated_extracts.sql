WITH in_place AS (
    SELECT list_reduce(
        list({'id': download_id, 'lines': line_count} ORDER BY started_at, download_id),
        lambda kept, fetched: CASE WHEN 2 * fetched.lines < kept.lines THEN kept ELSE fetched END
    ).id AS download_id
    FROM measured_downloads WHERE succeeded AND has_header AND line_count > 1
    GROUP BY dataset, source_id
)
SELECT dataset, source_id, line_text FROM download_lines SEMI JOIN in_place USING (download_id)
