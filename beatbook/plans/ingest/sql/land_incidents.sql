SELECT source_id,
    nullif(id, '') AS id, nullif(case_number, '') AS case_number,
    nullif(date_text, '') AS date_text, nullif(block, '') AS block, nullif(iucr, '') AS iucr,
    nullif(description, '') AS description, nullif(primary_type, '') AS primary_type,
    nullif(location_description, '') AS location_description, nullif(arrest, '') AS arrest,
    nullif(domestic, '') AS domestic, nullif(beat, '') AS beat, nullif(district, '') AS district,
    nullif(ward, '') AS ward, community_area, nullif(fbi_code, '') AS fbi_code,
    nullif(x_coordinate, '') AS x_coordinate, nullif(y_coordinate, '') AS y_coordinate,
    nullif(year_text, '') AS year_text, nullif(updated_on, '') AS updated_on,
    nullif(latitude, '') AS latitude, nullif(longitude, '') AS longitude,
    nullif(location_text, '') AS location_text, nullif(historical_wards, '') AS historical_wards,
    nullif(zip_codes, '') AS zip_codes, nullif(community_areas, '') AS community_areas,
    nullif(census_tracts, '') AS census_tracts, nullif(wards, '') AS wards,
    nullif(zip_codes_b, '') AS zip_codes_b, nullif(police_districts, '') AS police_districts,
    nullif(police_beats, '') AS police_beats
FROM incidents
