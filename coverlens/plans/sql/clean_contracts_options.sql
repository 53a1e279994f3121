-- uses: derived_contracts
SELECT *
    EXCLUDE (
        imputed, apply_days, start_month, end_month, payout_ratio_total, payout_ratio_active_year
    )
    REPLACE (least(eff_end_date, DATE '2030-12-31') AS eff_end_date,
        least(end_year, 2030) AS end_year)
FROM derived_contracts WHERE NOT imputed
