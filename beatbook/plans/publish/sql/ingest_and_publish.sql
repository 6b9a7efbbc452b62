SELECT i.f[1] AS "ID", i.f[2] AS case_number, i.f[9] AS "Arrest", i.f[10] AS "Domestic",
    i.f[5] AS "IUCR",
    CASE WHEN regexp_full_match(i.f[3], '\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d [AaPp][Mm]')
        THEN strftime(try_strptime(i.f[3], '%m/%d/%Y %I:%M:%S %p'), '%Y-%-m-%-d') END AS "Date",
    i.f[7] AS primary_type, a.f[7] AS "COMMUNITY",
    coalesce(i.f[20], 'None') || ',' || coalesce(i.f[21], 'None') AS "Location"
FROM delivered_fields i JOIN delivered_fields a ON i.community_area = a.area_number
WHERE i.is_latest AND a.is_latest
