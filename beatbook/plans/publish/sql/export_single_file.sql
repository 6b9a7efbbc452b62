SELECT nullif(id, '') AS "ID", nullif(case_number, '') AS case_number,
    nullif(arrest, '') AS "Arrest", nullif(domestic, '') AS "Domestic", nullif(iucr, '') AS "IUCR",
    day_text AS "Date", nullif(primary_type, '') AS primary_type,
    nullif(community, '') AS "COMMUNITY", lat_lon AS "Location"
FROM paired_reports
