SELECT row_no, source_id,
    id, case_number, date_text, block, iucr, description, primary_type, location_description,
    arrest, domestic, beat, district, ward, community_area, fbi_code, x_coordinate, y_coordinate,
    year_text, updated_on, latitude, longitude, location_text, historical_wards, zip_codes,
    community_areas, census_tracts, wards, zip_codes_b, police_districts, police_beats,
    CASE WHEN id IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY id) END AS copies
FROM reports
QUALIFY id IS NULL
    OR row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, row_no DESC) = 1
