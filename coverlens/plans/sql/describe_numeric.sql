-- uses: ledger_cells
SELECT column_name, count(x) AS filled, avg(x) AS mean, stddev_samp(x) AS deviation,
    min(x) AS minimum, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
    quantile_cont(x, 0.75) AS q3, max(x) AS maximum
FROM (SELECT column_name, try_cast(value AS DOUBLE) AS x FROM ledger_cells
    WHERE kind LIKE 'DECIMAL%')
GROUP BY column_name
