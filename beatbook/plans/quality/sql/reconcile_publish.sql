SELECT source_id,
    count(DISTINCT row_no) AS input_rows,
    count(*) FILTER (community_area IS NULL) AS null_key_rows,
    count(*) FILTER (community_area IS NOT NULL AND area_number IS NULL) AS unmatched_rows,
    count(DISTINCT row_no) FILTER (area_number IS NOT NULL) AS matched_rows,
    count(area_number) AS published_rows,
    count(area_number) FILTER (occurred_at IS NULL) AS null_date_rows,
    count(area_number) FILTER (coalesce(latitude, '') = '' OR coalesce(longitude, '') = '')
        AS no_location_rows
FROM reports LEFT JOIN numbered_areas ON community_area = area_number
GROUP BY source_id
