WITH weeks AS (SELECT DISTINCT date_trunc('week', received_at)::DATE AS week_start FROM messages),
known AS (
    SELECT week_start, days, id, date_trunc('month', occurred_at)::DATE AS month_start, primary_type
    FROM weeks, (VALUES (0), (7)) AS moments(days), records
    WHERE id IS NOT NULL AND (NOT is_update OR received_at < week_start + days)
    QUALIFY row_number() OVER (PARTITION BY week_start, days, id
        ORDER BY updated_at DESC NULLS LAST, is_update DESC, serial DESC) = 1
)
SELECT week_start, month_start, primary_type, count(*) FILTER (first_seen = 7) AS gained,
    count(*) FILTER (last_seen = 0) AS lost, count(*) FILTER (last_seen = 7) AS incidents
FROM (
    SELECT week_start, id, month_start, primary_type, min(days) AS first_seen, max(days) AS last_seen
    FROM known GROUP BY ALL
)
GROUP BY ALL
HAVING gained + lost > 0
