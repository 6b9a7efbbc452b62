SELECT occurred_on AS event_date, community_area,
    count(*) FILTER (received_at <= occurred_at + INTERVAL 604800 SECOND) AS on_time,
    count(*) FILTER (received_at > occurred_at + INTERVAL 604800 SECOND) AS late
FROM messages WHERE occurred_at IS NOT NULL
GROUP BY occurred_on, community_area
