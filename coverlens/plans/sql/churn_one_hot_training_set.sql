-- uses: contracts_with_products, contracts_split_by_date, hot_levels
WITH measures AS (
    SELECT contract_ref, COLUMNS([
        'expatriate', 'additional_insurance', 'gender_f', 'gender_e', 'paid', 'policy_age',
        'insured_age', 'apply_days', 'start_year', 'start_month', 'premium_total', 'claimed_total',
        'claims_total', 'payout_days_total', 'payout_ratio_total', 'premium_active_year',
        'claimed_active_year', 'claims_active_year', 'payout_days_active_year',
        'payout_ratio_active_year', 'product_category', 'is_health', 'group_code',
        'own_claims_handling', 'own_premium_handling', 'max_policy_duration',
        'max_renewal_duration', 'max_renewals', 'min_age', 'max_age', 'max_sign_age'
    ])::DOUBLE
    FROM contracts_with_products
), cells AS (
    SELECT * FROM measures UNPIVOT INCLUDE NULLS (
        raw_value FOR feature IN (COLUMNS(* EXCLUDE contract_ref)))
    UNION ALL
    SELECT contract_ref, feature, (hot IS NOT DISTINCT FROM feature)::DOUBLE
    FROM hot_levels
    JOIN (SELECT DISTINCT attribute, hot AS feature FROM hot_levels WHERE hot IS NOT NULL)
        USING (attribute)
), ranged AS (
    SELECT contract_ref, feature, split, terminated AS label, active, raw_value,
        min(raw_value) FILTER (split = 'train') OVER (PARTITION BY feature) AS low,
        max(raw_value) FILTER (split = 'train') OVER (PARTITION BY feature) AS high
    FROM cells JOIN contracts_split_by_date USING (contract_ref)
)
SELECT * EXCLUDE (low, high), (raw_value - low) / coalesce(nullif(high - low, 0), 1) AS scaled_value
FROM ranged
