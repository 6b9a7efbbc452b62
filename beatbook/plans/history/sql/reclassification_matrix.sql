WITH ends AS (
    SELECT id,
        upper(trim(first(primary_type ORDER BY place), ' ')) AS first_type,
        upper(trim(last(primary_type ORDER BY place), ' ')) AS last_type,
        last(is_arrest ORDER BY place) AND NOT first(is_arrest ORDER BY place) AS gained
    FROM (
        SELECT *, row_number() OVER (ORDER BY updated_at NULLS FIRST, is_update, serial) AS place
        FROM records WHERE id IS NOT NULL
    )
    GROUP BY id
)
SELECT first_type, last_type, count(*) AS incident_ids, count(*) FILTER (gained) AS gained_arrest,
    count(*) / sum(count(*)) OVER (PARTITION BY first_type) AS share
FROM ends
GROUP BY first_type, last_type
