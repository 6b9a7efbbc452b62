WITH kept AS MATERIALIZED (
    SELECT (x // 1000)::INTEGER AS x, (y // 1000)::INTEGER AS y, occurred_on, count(*) OVER () AS n
    FROM first_reports WHERE has_position AND occurred_at IS NOT NULL
), squares AS (
    SELECT centers.x AS cell_x, centers.y AS cell_y, side_cells, occurred_on, n,
        count(*) OVER (PARTITION BY centers.x, centers.y, side_cells) AS in_square
    FROM (SELECT DISTINCT x, y FROM kept) AS centers, (VALUES (1), (3), (5)) AS sides(side_cells), kept
    WHERE 2 * greatest(abs(kept.x - centers.x), abs(kept.y - centers.y)) < side_cells
), spans AS (
    SELECT end_date, span_days, occurred_on,
        sum(count(*)) OVER (PARTITION BY end_date, span_days) AS in_span
    FROM (SELECT DISTINCT occurred_on AS end_date FROM kept), (VALUES (1), (3), (7)) AS lengths(span_days), kept
    WHERE end_date - occurred_on BETWEEN 0 AND span_days - 1
    GROUP BY end_date, span_days, occurred_on
), windows AS (
    SELECT end_date, cell_x, cell_y, side_cells, span_days, n, count(*) AS observed,
        in_square::DOUBLE * in_span / n AS expected
    FROM squares JOIN spans USING (occurred_on) GROUP BY ALL
)
SELECT * EXCLUDE (n),
    observed * ln(observed / expected) + (n - observed) * ln((n - observed) / (n - expected)) AS score
FROM windows WHERE observed > 1 AND observed > expected
QUALIFY row_number() OVER (
    PARTITION BY end_date ORDER BY score DESC, side_cells, span_days, cell_x, cell_y) = 1
