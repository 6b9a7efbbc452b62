WITH states AS (
    SELECT *, struct_pack(iucr, primary_type, arrest, community_area) AS state
    FROM records WHERE id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY is_update DESC, serial DESC) = 1
),
changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY updated_at)
)
SELECT id, (row_number() OVER in_time)::INTEGER AS version_no, iucr, primary_type, arrest,
    community_area, updated_at AS valid_from, lead(updated_at) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY id ORDER BY updated_at)
