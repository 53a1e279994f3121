-- uses: premium_lines
WITH lines AS (
    SELECT * FROM premium_lines WHERE is_health AND main_product_code IS NOT NULL
), keyed AS (
    SELECT 'month' AS breakdown, main_product_code, premium_month, NULL AS zone_desc,
        NULL::INT AS policy_age_at_premium, net_amount, contract_id
    FROM lines WHERE premium_month IS NOT NULL
    UNION ALL
    SELECT 'month_zone', main_product_code, premium_month, zone_desc, NULL, net_amount, contract_id
    FROM lines WHERE premium_month IS NOT NULL AND zone_desc IS NOT NULL
    UNION ALL
    SELECT 'policy_age', main_product_code, NULL, NULL, policy_at_premium::INT, net_amount,
        contract_id
    FROM lines WHERE policy_at_premium IS NOT NULL
)
SELECT breakdown, main_product_code, premium_month, zone_desc, policy_age_at_premium,
    coalesce(sum(net_amount), 0)::DECIMAL(28, 2) AS sum_premium, avg(net_amount) AS mean_premium,
    count(contract_id) AS count_contract, count(DISTINCT contract_id) AS nunique_contract
FROM keyed GROUP BY ALL
