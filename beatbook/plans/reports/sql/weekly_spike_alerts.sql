WITH counts AS (
    SELECT community_area, date_trunc('week', occurred_at)::DATE AS week_start, count(*) AS n
    FROM reports WHERE community_area IS NOT NULL AND occurred_at IS NOT NULL
    GROUP BY ALL
),
weeks AS (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE
        AS week_start
    FROM counts
),
filled AS (
    SELECT community_area, week_start, coalesce(n, 0) AS incidents,
        avg(coalesce(n, 0)) OVER recent AS baseline
    FROM (SELECT DISTINCT community_area FROM counts) CROSS JOIN weeks
    LEFT JOIN counts USING (community_area, week_start)
    WINDOW recent AS (
        PARTITION BY community_area ORDER BY week_start ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER recent = 8
)
SELECT *, (incidents - baseline) / sqrt(greatest(baseline, 1)) AS score,
    score >= 3 AND incidents >= 5 AS is_spike
FROM filled
