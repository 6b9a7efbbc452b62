SELECT dataset, source_id, line_text
FROM download_lines SEMI JOIN latest_downloads USING (download_id)
