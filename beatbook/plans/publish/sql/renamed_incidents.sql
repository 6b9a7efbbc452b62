SELECT row_no,
    id AS "ID", case_number, date_text AS "Date", block AS "Block", iucr AS "IUCR",
    description AS "Description", primary_type, location_description, arrest AS "Arrest",
    domestic AS "Domestic", beat AS "Beat", district AS "District", ward AS "Ward", community_area,
    fbi_code AS "FBI_code", x_coordinate AS "X_coordinate", y_coordinate AS "Y_coordinate",
    year_text AS "Year", updated_on, latitude AS "Latitude", longitude AS "Longitude",
    location_text AS "Location", historical_wards, zip_codes, community_areas, census_tracts,
    wards AS "Wards", zip_codes_b AS "ZIP_codes_B", police_districts, police_beats
FROM incidents
