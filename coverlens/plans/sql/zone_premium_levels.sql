-- uses: premium_lines
SELECT main_product_code, zone_level, zone_name, premium_month,
    coalesce(sum(net_amount), 0)::DECIMAL(28, 2) AS premium
FROM (
    SELECT *, unnest(['all', 'model', 'united']) AS zone_level,
        unnest(['all', model_zone, zone_united]) AS zone_name
    FROM premium_lines
)
WHERE is_health AND main_product_code IS NOT NULL AND period_start < DATE '2023-01-01'
    AND zone_name IS NOT NULL
GROUP BY ALL
