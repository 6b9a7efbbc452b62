WITH headers AS (
    SELECT download_id, line_id AS header_id,
        [lower(regexp_replace(name, '[^A-Za-z0-9]', '', 'g')) FOR name IN f] AS names
    FROM delivered_fields WHERE dataset = 'incidents'
    QUALIFY row_number() OVER (PARTITION BY download_id ORDER BY line_id) = 1
),
bound AS (
    SELECT line_id, download_id,
        f[list_position(names, 'id')] AS id,
        f[list_position(names, 'date')] AS date_text,
        f[list_position(names, 'primarytype')] AS primary_type,
        f[list_position(names, 'description')] AS description,
        f[list_position(names, 'communityarea')] AS area_text,
        f[list_position(names, 'zipcodes')] AS zip_codes
    FROM delivered_fields JOIN headers USING (download_id) WHERE line_id > header_id
)
SELECT line_id, download_id, id,
    CASE WHEN regexp_full_match(date_text, '\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d [AaPp][Mm]')
        THEN try_strptime(date_text, '%m/%d/%Y %I:%M:%S %p')
        WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}')
        THEN try_strptime(date_text, '%Y-%m-%dT%H:%M:%S.%g') END AS occurred_at,
    primary_type, description,
    try_cast(regexp_extract(area_text, '^[+-]?\d+$') AS INTEGER) AS community_area, zip_codes
FROM bound WHERE regexp_full_match(id, '\d+')
