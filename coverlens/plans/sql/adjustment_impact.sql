-- uses: premium_lines, adjustments_load
WITH priced AS (
    SELECT l.product_code, premium_month, net_amount, premium_old, premium_new
    FROM (SELECT *, row_number() OVER () AS row_no FROM premium_lines) l
    LEFT JOIN adjustments_load a ON a.product_code = l.product_code AND a.zone_code = l.zone_code
        AND a.deductible = l.deductible AND adjustment_date <= period_start
        AND (min_age IS NULL OR person_at_premium >= min_age)
        AND (max_age IS NULL OR person_at_premium <= max_age)
    WHERE l.product_code IS NOT NULL AND period_start IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY row_no ORDER BY adjustment_date DESC, file_name DESC, line_no DESC) = 1
)
SELECT product_code, premium_month, count(*) AS lines, count(premium_old) AS matched_lines,
    coalesce(sum(net_amount) FILTER (premium_old IS NOT NULL), 0)::DECIMAL(28, 2) AS billed,
    coalesce(sum(premium_old), 0)::DECIMAL(28, 2) AS premium_old,
    coalesce(sum(premium_new), 0)::DECIMAL(28, 2) AS premium_new,
    coalesce(sum(premium_new) - sum(premium_old), 0)::DECIMAL(28, 2) AS premium_change
FROM priced GROUP BY product_code, premium_month
