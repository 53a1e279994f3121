-- uses: activity_cells
WITH widest AS (
    SELECT column_name, round_even(10 * (max(x) - min(x)) / favg(x), 0) / 10 AS spread,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM activity_cells GROUP BY column_name HAVING favg(x) <> 0
    ORDER BY spread DESC, column_name LIMIT 4
)
SELECT (row_number() OVER (ORDER BY spread DESC, column_name))::INT AS position,
    column_name, spread, q1, median, q3,
    min(x) FILTER (x >= low_fence) AS low_whisker, max(x) FILTER (x <= high_fence) AS high_whisker,
    count(*) FILTER (x < low_fence) AS low_outliers,
    count(*) FILTER (x > high_fence) AS high_outliers
FROM widest JOIN activity_cells USING (column_name)
GROUP BY column_name, spread, q1, median, q3
