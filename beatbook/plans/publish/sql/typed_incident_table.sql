WITH timed AS (
    SELECT * REPLACE (
        coalesce(occurred_at,
            CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}')
                THEN try_strptime(date_text, '%Y-%m-%dT%H:%M:%S.%g') END) AS occurred_at,
        coalesce(updated_at,
            CASE WHEN regexp_full_match(updated_on, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}')
                THEN try_strptime(updated_on, '%Y-%m-%dT%H:%M:%S.%g') END) AS updated_at)
    FROM reports
)
SELECT row_no, id, nullif(upper(trim(case_number, ' ')), '') AS case_number, occurred_at,
    updated_at, year(occurred_at)::INTEGER AS incident_year,
    nullif(upper(trim(primary_type, ' ')), '') AS primary_type,
    CASE WHEN lower(arrest) IN ('true', 'y') THEN true
        WHEN lower(arrest) IN ('false', 'n') THEN false END AS arrest,
    CASE WHEN lower(domestic) IN ('true', 'y') THEN true
        WHEN lower(domestic) IN ('false', 'n') THEN false END AS domestic,
    district_no AS district, community_area,
    CASE WHEN has_point THEN lat END AS latitude, CASE WHEN has_point THEN lon END AS longitude
FROM timed
