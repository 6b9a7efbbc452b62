SELECT block_name AS block, n AS incidents, row_number() OVER ranking AS place,
    sum(n) OVER ranking / sum(n) OVER () AS cumulative_share,
    2 * (sum(n) OVER ranking - n) < sum(n) OVER () AS in_top_half
FROM (SELECT block_name, count(*) AS n FROM reports WHERE block_name IS NOT NULL GROUP BY ALL)
WINDOW ranking AS (ORDER BY n DESC, block_name)
