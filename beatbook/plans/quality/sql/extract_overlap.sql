WITH contents AS (
    SELECT DISTINCT source_id, id, struct_pack(
        id, case_number, date_text, block, iucr, description, primary_type, location_description,
        arrest, domestic, beat, district, ward, community_area, fbi_code, x_coordinate,
        y_coordinate, year_text, updated_on, latitude, longitude, location_text, historical_wards,
        zip_codes, community_areas, census_tracts, wards, zip_codes_b, police_districts,
        police_beats
    ) AS content
    FROM incidents WHERE id IS NOT NULL
),
extracts AS (SELECT source_id, count(DISTINCT id) AS ids FROM incidents GROUP BY source_id),
shared AS (
    SELECT a.source_id AS source_a, b.source_id AS source_b, count(DISTINCT a.id) AS in_both,
        count(DISTINCT a.id) FILTER (a.content IS NOT DISTINCT FROM b.content) AS alike
    FROM contents a JOIN contents b ON a.id = b.id AND a.source_id < b.source_id
    GROUP BY ALL
)
SELECT a.source_id AS source_a, b.source_id AS source_b, coalesce(in_both, 0) AS shared_ids,
    coalesce(alike, 0) AS identical_ids, shared_ids - identical_ids AS conflicting_ids,
    shared_ids / nullif(a.ids + b.ids - shared_ids, 0) AS overlap_share
FROM extracts a JOIN extracts b ON a.source_id < b.source_id
LEFT JOIN shared ON shared.source_a = a.source_id AND shared.source_b = b.source_id
