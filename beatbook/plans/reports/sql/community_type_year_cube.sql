SELECT grouping(community, primary_type, incident_year)::INTEGER AS summed_over,
    community, primary_type, incident_year, count(*) AS incidents,
    count(*) FILTER (is_arrest) AS arrests, count(*) FILTER (is_domestic) AS domestic_cases,
    count(*) FILTER (is_arrest) / count(*) AS arrest_rate
FROM (SELECT *, year(occurred_at)::INTEGER AS incident_year FROM paired_reports)
GROUP BY CUBE (community, primary_type, incident_year)
HAVING count(*) > 0
