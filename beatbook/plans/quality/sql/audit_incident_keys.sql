WITH spellings AS (
    SELECT f[14] AS key_text, community_area, count(*) AS line_count,
        try_cast(regexp_extract(f[14], '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER) AS number
    FROM delivered_fields WHERE dataset = 'incidents'
    GROUP BY ALL
)
SELECT key_text, number AS area_number, line_count,
    CASE WHEN NOT EXISTS (FROM numbered_areas WHERE area_number = number) THEN 'lost'
        WHEN community_area IS NULL THEN 'recoverable'
        ELSE 'matched'
    END AS outcome
FROM spellings
