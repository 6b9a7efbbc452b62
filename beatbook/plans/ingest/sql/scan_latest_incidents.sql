SELECT
    f[1] AS "ID", f[2] AS "Case Number", f[3] AS "Date", f[4] AS "Block", f[5] AS "IUCR",
    f[6] AS "Description", f[7] AS "Primary Type", f[8] AS "Location Description", f[9] AS "Arrest",
    f[10] AS "Domestic", f[11] AS "Beat", f[12] AS "District", f[13] AS "Ward",
    community_area AS "Community Area", f[15] AS "FBI Code", f[16] AS "X Coordinate",
    f[17] AS "Y Coordinate", f[18] AS "Year", f[19] AS "Updated On", f[20] AS "Latitude",
    f[21] AS "Longitude", f[22] AS "Location", f[23] AS "Historical Wards 2003-2015",
    f[24] AS "Zip Codes", f[25] AS "Community Areas", f[26] AS "Census Tracts", f[27] AS "Wards",
    f[28] AS "Boundaries - ZIP Codes", f[29] AS "Police Districts", f[30] AS "Police Beats"
FROM delivered_fields WHERE dataset = 'incidents' AND is_latest AND trim(line_text, ' ') <> ''
