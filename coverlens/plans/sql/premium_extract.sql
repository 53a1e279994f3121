-- uses: ledger_ages, contract_pseudonyms, product_pseudonyms
WITH lines AS (
    SELECT l.* REPLACE (pseudonym AS main_product_name), contract_ref
    FROM ledger_ages l JOIN contract_pseudonyms USING (contract_id)
    JOIN product_pseudonyms USING (main_product_code, main_product_name)
    WHERE line_kind = 'P' AND main_product_code = 'G007' AND product_group IN ('100', '102')
)
SELECT line_kind,
    nullif(regexp_replace(COLUMNS('^status_.*'), '[^\x00-\xFF]', '?', 'g'), '') AS "\0",
    birth_date,
    nullif(regexp_replace(nationality, '[^\x00-\xFF]', '?', 'g'), '') AS nationality,
    person_at_premium::INT AS age_at_premium, policy_at_premium::INT AS policy_age_at_premium,
    period_start, period_end, start_date, eff_end_date, net_amount AS premium_amount, fee_amount,
    fee_rate, contract_ref,
    nullif(regexp_replace(product_code, '[^\x00-\xFF]', '?', 'g'), '') AS product_code,
    main_product_code, main_product_name, deductible,
    nullif(regexp_replace(COLUMNS('^(cmp_private|zone_.*)'), '[^\x00-\xFF]', '?', 'g'), '') AS "\0",
    nullif(regexp_replace(COLUMNS('^country_.*'), '[^\x00-\xFF]', '?', 'g'), '') AS "\0",
    nullif(regexp_replace(COLUMNS('^product_group.*'), '[^\x00-\xFF]', '?', 'g'), '') AS "\0"
FROM lines
