SELECT line_id, download_id,
    CASE WHEN trim(line_text, ' ') = '' THEN 'blank'
        WHEN lower(f[1]) = 'id' THEN 'header'
        WHEN len(string_split(line_text, '"')) % 2 = 0 THEN 'open_quote'
        WHEN len(f) < 30 THEN 'too_few_fields'
        WHEN len(f) > 30 THEN 'too_many_fields'
        WHEN f[14] <> '' AND try_cast(regexp_extract(f[14], '^[+-]?\d+$') AS INTEGER) IS NULL
            THEN 'bad_area'
    END AS reason,
    len(f)::INTEGER AS field_count, line_text
FROM (
    SELECT *, [replace(field[2:], '"', '')
        FOR field IN regexp_extract_all(',' || line_text, ',([^",]|"[^"]*("|$))*')] AS f
    FROM incident_lines
)
WHERE reason IS NOT NULL
