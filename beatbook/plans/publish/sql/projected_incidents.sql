SELECT row_no,
    id AS "ID", case_number, arrest AS "Arrest", domestic AS "Domestic", iucr AS "IUCR",
    day_text AS "Date", primary_type, lat_lon AS "Location"
FROM reports
