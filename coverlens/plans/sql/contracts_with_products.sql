-- uses: clean_contracts, product_export
SELECT c.*, product_category, is_health, group_code,
    CASE own_claims_handling WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS own_claims_handling,
    CASE own_premium_handling WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS own_premium_handling,
    coalesce(max_policy_duration, max(policy_age) OVER ()) AS max_policy_duration,
    coalesce(max_renewal_duration, 0) AS max_renewal_duration,
    coalesce(max_renewals, 0) AS max_renewals, coalesce(min_age, 0) AS min_age,
    coalesce(max_age, max(insured_age) OVER ()) AS max_age,
    coalesce(max_sign_age, max(insured_age) OVER ()) AS max_sign_age
FROM clean_contracts c
LEFT JOIN product_export p ON p.product_code = c.product_code
    AND p.main_product_code IS NOT NULL AND p.product_category IS NOT NULL
