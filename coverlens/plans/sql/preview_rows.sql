-- uses: policy_master
SELECT (row_number() OVER (ORDER BY contract_id))::INT AS position,
    contract_id, product_code, start_date, eff_end_date, active, terminated
FROM policy_master
QUALIFY position <= 5
