WITH entries AS (
    SELECT download_id AS side, area_number, list_sort(list(DISTINCT coalesce(f[7], ''))) AS names
    FROM delivered_fields WHERE area_number IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT download_id, area_number,
        any_value(names) FILTER (side = download_id) AS later,
        any_value(names) FILTER (side = previous_download_id) AS earlier
    FROM consecutive_downloads JOIN entries ON side IN (download_id, previous_download_id)
    GROUP BY ALL
)
SELECT download_id, area_number,
    CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'removed' ELSE 'renamed'
    END AS change_kind,
    (SELECT count(*) FROM incidents WHERE community_area = area_number) AS incident_rows
FROM compared WHERE later IS DISTINCT FROM earlier
