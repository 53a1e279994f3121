-- uses: ledger_cells
WITH counted AS (
    SELECT column_name, value, count(value) AS n FROM ledger_cells
        WHERE kind = 'VARCHAR' GROUP BY ALL
)
SELECT column_name, sum(n)::BIGINT AS filled, count(value) AS distinct_values,
    first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_count,
    top_count / nullif(filled, 0) AS top_share
FROM counted GROUP BY column_name
