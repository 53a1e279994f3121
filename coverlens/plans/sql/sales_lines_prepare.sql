-- uses: premium_extract, ledger_country_regions
SELECT contract_ref, product_code, status_code, zone_desc,
    zone_model || '/' || zone_code AS model_zone,
    CASE WHEN model_zone = 'M2/1' THEN 'DE' WHEN model_zone IN ('M1/2', 'M2/3') THEN 'CAN'
        WHEN model_zone IN ('M1/1', 'M2/2') THEN 'noCAN' END AS zone_united,
    n.region AS nation_region, c.region AS country_region,
    date_trunc('month', period_start)::DATE AS premium_month, birth_date, start_date, eff_end_date,
    date_trunc('month', start_date)::DATE AS policy_start_month,
    (
        SELECT max(valid_from) FROM tariff_versions v
        WHERE v.product_code = e.product_code AND valid_from <= date_trunc('month', period_start)
    ) AS last_adjustment_date,
    age_at_premium, policy_age_at_premium,
    date_diff('month', start_date, period_start)::INT AS policy_age_months, premium_amount
FROM premium_extract e
LEFT JOIN ledger_country_regions n ON n.country_code = e.nationality
LEFT JOIN ledger_country_regions c ON c.country_code = e.country_code
WHERE period_start IS NOT NULL
