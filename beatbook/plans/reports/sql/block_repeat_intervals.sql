WITH timed AS (
    SELECT *, epoch(occurred_at)::BIGINT AS t
    FROM reports WHERE block_name IS NOT NULL AND occurred_at IS NOT NULL
)
SELECT row_no, block_name AS block, occurred_at,
    t - max(t) OVER (PARTITION BY block_name ORDER BY t
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seconds_since_previous,
    count(*) OVER (PARTITION BY block_name ORDER BY t
        RANGE BETWEEN 2592000 PRECEDING AND 1 PRECEDING) AS prior_30_days,
    count(primary_type) OVER (PARTITION BY block_name, primary_type ORDER BY t
        RANGE BETWEEN 2592000 PRECEDING AND 1 PRECEDING) AS prior_same_type
FROM timed
