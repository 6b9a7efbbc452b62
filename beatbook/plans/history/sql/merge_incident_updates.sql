SELECT
    id, case_number, date_text, block, iucr, description, primary_type, location_description,
    arrest, domestic, beat, district, ward, community_area, fbi_code, x_coordinate, y_coordinate,
    year_text, updated_on, latitude, longitude, location_text, historical_wards, zip_codes,
    community_areas, census_tracts, wards, zip_codes_b, police_districts, police_beats,
    CASE WHEN id NOT IN (SELECT id FROM incidents WHERE id IS NOT NULL) THEN 'inserted'
        WHEN is_update THEN 'updated' ELSE 'kept' END AS outcome
FROM newest_records
