-- uses: ledger_cells
WITH counted AS (
    SELECT column_name, count(*) AS total_rows,
        count(*) FILTER (value IS NULL OR (kind = 'DOUBLE' AND value LIKE '%nan')) AS missing,
        round_even(1000 * missing / total_rows, 0) / 10 AS missing_percent
    FROM ledger_cells GROUP BY column_name
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY missing DESC, column_name) AS place FROM counted
)
SELECT * EXCLUDE (place),
    CASE WHEN missing_percent > 0 AND place <= 10 THEN place::INT END AS worst_rank
FROM ranked
