SELECT community,
    (row_number() OVER (PARTITION BY community ORDER BY n DESC, primary_type))::INTEGER AS place,
    primary_type, n AS incidents, n / sum(n) OVER (PARTITION BY community) AS share,
    share / (sum(n) OVER (PARTITION BY primary_type) / sum(n) OVER ()) AS location_quotient
FROM (
    SELECT community, primary_type, count(*) AS n
    FROM paired_reports WHERE primary_type IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 5
