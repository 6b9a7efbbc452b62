SELECT ward_no AS ward, community_area, count(*) AS incidents,
    count(*) / sum(count(*)) OVER (PARTITION BY ward_no) AS share_of_ward,
    count(*) / sum(count(*)) OVER (PARTITION BY community_area) AS share_of_area
FROM (SELECT *, try_cast(regexp_extract(ward, '^\d{1,9}$') AS INTEGER) AS ward_no FROM incidents)
WHERE ward_no IS NOT NULL AND community_area IS NOT NULL
GROUP BY ward_no, community_area
