WITH counts AS (
    SELECT primary_type, date_trunc('month', occurred_at)::DATE AS month_start, count(*) AS n
    FROM reports WHERE occurred_at IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS m
    FROM counts
),
filled AS (
    SELECT t.primary_type, m AS month_start, coalesce(n, 0) AS incidents
    FROM (SELECT DISTINCT primary_type FROM counts) t CROSS JOIN months
    LEFT JOIN counts c ON c.primary_type IS NOT DISTINCT FROM t.primary_type AND c.month_start = m
)
SELECT *,
    (sum(incidents) OVER (PARTITION BY primary_type, year(month_start) ORDER BY month_start))::BIGINT
        AS year_to_date,
    lag(incidents, 12) OVER (PARTITION BY primary_type ORDER BY month_start) AS year_before,
    (incidents - year_before) / nullif(year_before, 0) AS change_rate
FROM filled
