WITH entries AS (
    SELECT download_id AS side, replace(split_part(line_text, ',', 1), '"', '') AS id,
        list_sort(list(DISTINCT line_text)) AS content
    FROM incident_lines WHERE regexp_full_match(id, '\d+')
    GROUP BY ALL
),
compared AS (
    SELECT download_id, id, source_id, previous_download_id,
        any_value(content) FILTER (side = download_id) AS later,
        any_value(content) FILTER (side = previous_download_id) AS earlier
    FROM consecutive_downloads JOIN entries ON side IN (download_id, previous_download_id)
    WHERE dataset = 'incidents'
    GROUP BY ALL
)
SELECT download_id, id, source_id, previous_download_id,
    CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'removed' ELSE 'changed'
    END AS change_kind
FROM compared WHERE later IS DISTINCT FROM earlier
