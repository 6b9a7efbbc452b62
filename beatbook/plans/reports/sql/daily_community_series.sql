WITH counts AS (
    SELECT community, occurred_on, count(*) AS n
    FROM paired_reports WHERE occurred_on IS NOT NULL
    GROUP BY ALL
),
days AS (
    SELECT min(occurred_on) AS first_date,
        unnest(generate_series(min(occurred_on), max(occurred_on), INTERVAL 1 DAY))::DATE AS d
    FROM counts
)
SELECT t.community, d AS incident_date, coalesce(n, 0) AS incidents,
    CASE WHEN d - 6 >= first_date THEN avg(coalesce(n, 0))
        OVER (PARTITION BY t.community ORDER BY d ROWS 6 PRECEDING) END AS mean_7,
    CASE WHEN d - 27 >= first_date THEN avg(coalesce(n, 0))
        OVER (PARTITION BY t.community ORDER BY d ROWS 27 PRECEDING) END AS mean_28
FROM (SELECT DISTINCT community FROM counts) t CROSS JOIN days
LEFT JOIN counts c ON c.community IS NOT DISTINCT FROM t.community AND occurred_on = d
