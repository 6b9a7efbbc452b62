SELECT row_no, source_id, id, case_number, community_area,
    CASE WHEN community_area IS NULL THEN 'null_key' ELSE 'unknown_area' END AS reason
FROM incidents ANTI JOIN numbered_areas ON community_area = area_number
