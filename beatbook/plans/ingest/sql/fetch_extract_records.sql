SELECT download_id, source_id, row_no,
    f[1] AS id, f[2] AS case_number, f[3] AS date_text, f[4] AS block, f[5] AS iucr,
    f[6] AS description, f[7] AS primary_type, f[8] AS location_description, f[9] AS arrest,
    f[10] AS domestic, f[11] AS beat, f[12] AS district, f[13] AS ward, f[14] AS community_area,
    f[15] AS fbi_code, f[16] AS x_coordinate, f[17] AS y_coordinate, f[18] AS year_text,
    f[19] AS updated_on, f[20] AS latitude, f[21] AS longitude, f[22] AS location_text,
    f[23] AS historical_wards, f[24] AS zip_codes, f[25] AS community_areas, f[26] AS census_tracts,
    f[27] AS wards, f[28] AS zip_codes_b, f[29] AS police_districts, f[30] AS police_beats
FROM fetched_records WHERE row_no > 0
