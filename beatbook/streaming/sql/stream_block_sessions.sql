WITH gaps AS (
    SELECT block_name, occurred_at,
        occurred_at > lag(occurred_at) OVER (PARTITION BY block_name ORDER BY occurred_at)
            + INTERVAL 72 HOUR AS starts_session
    FROM messages WHERE block_name IS NOT NULL AND occurred_at IS NOT NULL
)
SELECT block_name AS block, min(occurred_at) AS first_at, max(occurred_at) AS last_at,
    count(*) AS messages
FROM (
    SELECT *, count(*) FILTER (starts_session)
        OVER (PARTITION BY block_name ORDER BY occurred_at) AS session_no
    FROM gaps
)
GROUP BY block_name, session_no
