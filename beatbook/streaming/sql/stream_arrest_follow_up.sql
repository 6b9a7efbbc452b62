SELECT r.update_id AS report_update_id, a.update_id AS arrest_update_id, r.id, r.primary_type,
    (epoch_us(a.received_at) - epoch_us(r.received_at)) // 1000000 AS wait_seconds
FROM messages r JOIN messages a ON r.id = a.id
WHERE lower(r.arrest) = 'false' AND lower(a.arrest) = 'true'
    AND a.received_at > r.received_at AND a.received_at <= r.received_at + INTERVAL 1209600 SECOND
