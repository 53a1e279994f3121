-- uses: policy_master, contract_activity, contract_pseudonyms
WITH joined AS (
    SELECT *, 'Product ' || main_product_code[3:4] AS main_product_name
    FROM policy_master JOIN contract_activity USING (contract_id)
    JOIN contract_pseudonyms USING (contract_id)
)
SELECT contract_ref, start_date, end_date, eff_end_date, update_date, ref_date, active, apply_date,
    sign_date, paid_until, notice_date,
    nullif(regexp_replace(termination_reason, '[^\x00-\xFF]', '?', 'g'), '') AS termination_reason,
    terminated,
    nullif(regexp_replace(
        COLUMNS('^(product_code|main_product_code|main_product_name)$'), '[^\x00-\xFF]', '?', 'g'
    ), '') AS "\0",
    birth_date,
    nullif(regexp_replace(
        COLUMNS('^(gender|nationality|holder_country|expatriate|additional_insurance)$'),
        '[^\x00-\xFF]', '?', 'g'
    ), '') AS "\0",
    COLUMNS('_(total|last_year|active_year)$')
FROM joined
