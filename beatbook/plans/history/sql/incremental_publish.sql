SELECT id AS "ID", case_number, arrest AS "Arrest", domestic AS "Domestic", iucr AS "IUCR",
    day_text AS "Date", primary_type, community AS "COMMUNITY", lat_lon AS "Location"
FROM newest_records JOIN numbered_areas ON community_area = area_number
