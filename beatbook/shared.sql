-- Extract rows and distinct update messages, each with its fields read by the library's rules.
records AS NOT MATERIALIZED (
    SELECT *,
        occurred_at::DATE AS occurred_on,
        strftime(occurred_at, '%Y-%-m-%-d') AS day_text,
        coalesce(abs(lat) <= 90 AND abs(lon) <= 180, false) AS has_point,
        coalesce(x > 0 AND y > 0, false) AS has_position
    FROM (
        SELECT *,
            update_id IS NOT NULL AS is_update,
            coalesce(update_id, row_no) AS serial,
            CASE WHEN regexp_full_match(date_text, '\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d [AaPp][Mm]')
                THEN try_strptime(date_text, '%m/%d/%Y %I:%M:%S %p') END AS occurred_at,
            CASE WHEN regexp_full_match(updated_on, '\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d [AaPp][Mm]')
                THEN try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') END AS updated_at,
            try_cast(regexp_extract(latitude, '^-?\d+(\.\d+)?$') AS DOUBLE) AS lat,
            try_cast(regexp_extract(longitude, '^-?\d+(\.\d+)?$') AS DOUBLE) AS lon,
            try_cast(regexp_extract(x_coordinate, '^\d{1,9}$') AS BIGINT) AS x,
            try_cast(regexp_extract(y_coordinate, '^\d{1,9}$') AS BIGINT) AS y,
            try_cast(regexp_extract(district, '^\d{1,9}$') AS INTEGER) AS district_no,
            nullif(upper(trim(block, ' ')), '') AS block_name,
            coalesce(lower(arrest) = 'true', false) AS is_arrest,
            coalesce(lower(domestic) = 'true', false) AS is_domestic,
            coalesce(latitude, 'None') || ',' || coalesce(longitude, 'None') AS lat_lon
        FROM (SELECT * FROM incidents UNION ALL BY NAME SELECT DISTINCT * FROM incident_updates)
    )
),
reports AS NOT MATERIALIZED (SELECT * FROM records WHERE NOT is_update),
messages AS NOT MATERIALIZED (SELECT * FROM records WHERE is_update),
first_reports AS (
    SELECT * FROM reports WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no) = 1
),
newest_records AS (
    SELECT * FROM records WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY updated_at DESC NULLS LAST, is_update DESC, serial DESC) = 1
),

-- Areas with the number that their text key is read as, and the pairs that the area join makes.
numbered_areas AS (
    SELECT *,
        try_cast(regexp_extract(area_numba, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER) AS area_number
    FROM areas
),
paired_reports AS (
    SELECT reports.*, community FROM reports JOIN numbered_areas ON community_area = area_number
),

-- Downloads and their lines. In `delivered_fields`, `f` lists the values of a line read alone.
latest_downloads AS (
    SELECT * FROM downloads WHERE succeeded
    QUALIFY row_number() OVER (
        PARTITION BY dataset, source_id ORDER BY started_at DESC, download_id DESC) = 1
),
consecutive_downloads AS (
    SELECT *, lag(download_id) OVER (
        PARTITION BY dataset, source_id ORDER BY started_at, download_id) AS previous_download_id
    FROM downloads WHERE succeeded
    QUALIFY previous_download_id IS NOT NULL
),
download_lines AS (
    SELECT * FROM downloads JOIN incident_lines USING (download_id) WHERE dataset = 'incidents'
    UNION ALL
    SELECT * FROM downloads JOIN area_lines USING (download_id) WHERE dataset = 'areas'
),
measured_downloads AS (
    SELECT downloads.*, count(line_id) AS line_count,
        arg_min(line_text = CASE downloads.dataset
            WHEN 'incidents' THEN
                'ID,Case Number,Date,Block,IUCR,Description,Primary Type,Location Description,'
                || 'Arrest,Domestic,Beat,District,Ward,Community Area,FBI Code,X Coordinate,'
                || 'Y Coordinate,Year,Updated On,Latitude,Longitude,Location,'
                || 'Historical Wards 2003-2015,Zip Codes,Community Areas,Census Tracts,Wards,'
                || 'Boundaries - ZIP Codes,Police Districts,Police Beats'
            ELSE 'the_geom,PERIMETER,AREA,COMAREA,COMAREA_ID,AREA_NUMBA,COMMUNITY,AREA_NUM_1,'
                || 'SHAPE_AREA,SHAPE_LEN'
            END, line_id) AS has_header
    FROM downloads LEFT JOIN download_lines USING (download_id)
    GROUP BY ALL
),
delivered_fields AS (
    SELECT *,
        download_id IN (SELECT download_id FROM latest_downloads) AS is_latest,
        CASE WHEN dataset = 'incidents'
            THEN try_cast(regexp_extract(f[14], '^[+-]?\d+$') AS INTEGER) END AS community_area,
        CASE WHEN dataset = 'areas'
            THEN try_cast(regexp_extract(f[6], '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER)
            END AS area_number
    FROM (
        SELECT *, [
            nullif(CASE WHEN field[2] = '"'
                THEN replace(regexp_extract(field, '^,"((?:[^"]|"")*)', 1), '""', '"')
                ELSE field[2:] END, '')
            FOR field IN regexp_extract_all(',' || line_text, ',("([^"]|"")*"?)?[^,]*')
        ] AS f
        FROM download_lines WHERE succeeded
    )
),

-- Incident files read as a whole, so that a record may span lines; `row_no` 0 is the header.
fetched_records AS (
    SELECT download_id, source_id,
        row_number() OVER (PARTITION BY download_id ORDER BY first_line) - 1 AS row_no, [
            nullif(CASE WHEN field[2] = '"' THEN replace(field[3:-2], '""', '"') ELSE field[2:] END, '')
            FOR field IN regexp_extract_all(',' || record_text, ',("([^"]|"")*")?[^,]*')
        ] AS f
    FROM (
        SELECT download_id, source_id, min(line_id) AS first_line,
            string_agg(line_text, chr(10) ORDER BY line_id) AS record_text
        FROM (
            SELECT *, count(*) FILTER (quotes_before % 2 = 0)
                OVER (PARTITION BY download_id ORDER BY line_id) AS record_no
            FROM (
                SELECT *, coalesce(sum(length(line_text) - length(replace(line_text, '"', ''))) OVER (
                    PARTITION BY download_id ORDER BY line_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS quotes_before
                FROM download_lines WHERE succeeded AND dataset = 'incidents'
            )
        )
        GROUP BY download_id, source_id, record_no
    )
    WHERE record_text <> ''
)
