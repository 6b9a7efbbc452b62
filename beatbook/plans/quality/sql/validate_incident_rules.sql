SELECT * FROM (
    SELECT row_no, unnest([
        CASE WHEN coalesce(id, '') = '' THEN 'missing_id' END,
        CASE WHEN id <> '' AND row_no > min(row_no) OVER (PARTITION BY id) THEN 'repeated_id' END,
        CASE WHEN occurred_at IS NULL THEN 'bad_date' END,
        CASE WHEN coalesce(year_text, '') <> strftime(occurred_at, '%Y') THEN 'year_mismatch' END,
        CASE WHEN updated_at < occurred_at THEN 'updated_before_date' END,
        CASE WHEN coalesce(lower(arrest), '') NOT IN ('true', 'false')
            OR coalesce(lower(domestic), '') NOT IN ('true', 'false') THEN 'bad_flag' END,
        CASE WHEN NOT has_point THEN 'bad_point' END
    ]) AS rule_name, source_id
    FROM reports
)
WHERE rule_name IS NOT NULL
