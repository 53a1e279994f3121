-- The contracts that pass all cleaning rules, with every column that some option asks for.
-- uses: screened_contracts
WITH dated AS (
    SELECT COLUMNS(lambda name: NOT regexp_matches(name, 'date|until')),
        CASE WHEN COLUMNS('.*(date|until).*') BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'
            THEN COLUMNS('.*(date|until).*') END AS "\0"
    FROM screened_contracts WHERE failed_step IS NULL
), ended AS (
    SELECT * REPLACE (coalesce(eff_end_date, DATE '2099-12-21') AS eff_end_date) FROM dated
)
SELECT imputed, contract_ref, start_date, eff_end_date, active, terminated,
    coalesce(terminated = 1 AND termination_reason IN ('10014', '10015', '10016'), false)::INT
        AS ds_terminated,
    coalesce(termination_reason, 'None') AS termination_reason, product_code, main_product_code,
    coalesce(nationality, 'XX') AS nationality, coalesce(holder_country, 'XX') AS holder_country,
    CASE WHEN expatriate IN ('Y', 'N') THEN expatriate = 'Y' END AS expatriate,
    CASE WHEN additional_insurance IN ('Y', 'N') THEN additional_insurance = 'Y' END
        AS additional_insurance,
    (gender IS NOT DISTINCT FROM 'F')::INT AS gender_f,
    (gender IS NOT DISTINCT FROM 'E')::INT AS gender_e,
    (paid_until IS NOT NULL)::INT AS paid,
    round_even((ref_date - start_date) / 30.436875, 0)::INT AS policy_age,
    round_even((update_date - birth_date) / 365.2425, 0)::INT AS insured_age,
    CASE WHEN apply_date < start_date THEN start_date - apply_date ELSE 0 END::INT AS apply_days,
    year(start_date)::INT AS start_year, month(start_date)::INT AS start_month,
    year(eff_end_date)::INT AS end_year, month(eff_end_date)::INT AS end_month,
    premium_total, payout_total, claimed_total, retained_total,
    premium_active_year, payout_active_year, claimed_active_year, retained_active_year,
    claims_total, claims_active_year, payout_days_total, payout_days_active_year,
    coalesce(payout_total::DOUBLE / nullif(claimed_total, 0)::DOUBLE, 1) AS payout_ratio_total,
    coalesce(payout_active_year::DOUBLE / nullif(claimed_active_year, 0)::DOUBLE, 1)
        AS payout_ratio_active_year
FROM ended
