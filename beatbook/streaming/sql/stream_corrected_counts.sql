SELECT community_area, primary_type, count(*) AS incidents, count(*) FILTER (is_arrest) AS arrests
FROM (
    SELECT * FROM messages WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
)
GROUP BY community_area, primary_type
