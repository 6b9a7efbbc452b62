SELECT f[1] AS id, min(started_at) AS first_seen, max(started_at) AS last_seen,
    count(*) AS deliveries
FROM delivered_fields WHERE f[1] IS NOT NULL AND community_area IS NOT NULL
GROUP BY ALL
