-- uses: customer_policies
SELECT contract_id, insured_id, holder_id, product_code, main_product_code, product_name,
    short_name, start_date, end_date, eff_end_date, apply_date::DATE AS apply_date,
    sign_date::DATE AS sign_date, paid_until, notice_date::DATE AS notice_date, termination_reason,
    (notice_date IS NOT NULL)::INT AS terminated,
    CASE WHEN eff_end_date < DATE '2023-09-23' THEN 0 ELSE 1 END AS active,
    CASE WHEN eff_end_date < DATE '2023-09-23' THEN eff_end_date ELSE DATE '2023-09-23' END
        AS ref_date,
    birth_date, gender, nationality, holder_country, expatriate, additional_insurance
FROM customer_policies LEFT JOIN products USING (product_code)
WHERE sign_date IS NOT NULL AND cancel_date IS NULL
