-- uses: derived_contracts
SELECT * EXCLUDE (imputed, payout_total, retained_total, payout_active_year, retained_active_year)
FROM derived_contracts WHERE imputed
