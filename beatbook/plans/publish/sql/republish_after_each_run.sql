WITH in_place AS (
    SELECT run_date, last(download_id ORDER BY started_at, download_id) AS download_id
    FROM (SELECT DISTINCT started_at::DATE AS run_date FROM downloads)
    JOIN downloads ON succeeded AND started_at::DATE <= run_date
    GROUP BY run_date, dataset, source_id
),
stored AS (SELECT * FROM in_place JOIN delivered_fields USING (download_id))
SELECT i.run_date, a.f[7] AS community, count(*) AS published_rows
FROM stored i JOIN stored a ON i.run_date = a.run_date AND i.community_area = a.area_number
GROUP BY ALL
