WITH coded AS (
    SELECT *, lpad(upper(trim(iucr, ' ')), greatest(length(trim(iucr, ' ')), 4)::INTEGER, '0') AS code
    FROM reports WHERE trim(iucr, ' ') <> ''
),
counted AS (
    SELECT *,
        count(primary_type) OVER (PARTITION BY code, primary_type) AS type_rows,
        count(description) OVER (PARTITION BY code, description) AS description_rows,
        count(fbi_code) OVER (PARTITION BY code, fbi_code) AS fbi_rows
    FROM coded
)
SELECT code,
    first(primary_type ORDER BY type_rows DESC, primary_type) AS primary_type,
    first(description ORDER BY description_rows DESC, description) AS description,
    first(fbi_code ORDER BY fbi_rows DESC, fbi_code) AS fbi_code,
    count(*) AS incident_rows, count(counted.primary_type) - max(type_rows) AS conflicting_rows,
    min(occurred_on) AS first_seen, max(occurred_on) AS last_seen
FROM counted
GROUP BY code
