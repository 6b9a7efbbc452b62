WITH RECURSIVE events AS (
    SELECT row_no, iucr, x, y, epoch(occurred_at)::BIGINT AS t
    FROM first_reports WHERE has_position AND iucr IS NOT NULL AND occurred_at IS NOT NULL
),
parents AS (
    SELECT a.row_no, first(b.row_no ORDER BY b.t DESC, b.row_no) AS parent_row_no
    FROM events a JOIN events b ON a.iucr = b.iucr AND a.t - b.t BETWEEN 1 AND 604800
        AND (a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= 800 * 800
    GROUP BY a.row_no
),
chains (row_no, parent_row_no, root_row_no, hops) AS (
    SELECT row_no, NULL::BIGINT, row_no, 0::BIGINT FROM events ANTI JOIN parents USING (row_no)
    UNION ALL
    SELECT parents.row_no, parents.parent_row_no, root_row_no, hops + 1
    FROM parents JOIN chains ON parents.parent_row_no = chains.row_no
)
SELECT * FROM chains
