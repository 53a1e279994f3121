-- uses: activity_cells
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS contracts,
    CASE WHEN min(a.x + 0 * b.x) < max(a.x + 0 * b.x) AND min(b.x + 0 * a.x) < max(b.x + 0 * a.x)
        THEN corr(a.x, b.x) END AS correlation,
    coalesce(abs(correlation) > 0.9, false) AS strong
FROM activity_cells a
JOIN activity_cells b ON a.contract_id = b.contract_id AND a.column_name < b.column_name
GROUP BY column_a, column_b
