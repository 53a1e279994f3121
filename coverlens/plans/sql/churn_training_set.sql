-- uses: contracts_split_by_date
WITH weighted AS (
    SELECT *, (split = 'train')::INT AS trains,
        sum(trains) OVER () AS n FROM contracts_split_by_date
), encoded AS (
    SELECT {'contract_ref': contract_ref, 'split': split, 'label': terminated, 'active': active}
        AS _row,
        sum(trains) OVER (PARTITION BY product_code) / n AS product_code,
        sum(trains) OVER (PARTITION BY main_product_code) / n AS main_product_code,
        sum(trains) OVER (PARTITION BY nationality) / n AS nationality,
        sum(trains) OVER (PARTITION BY holder_country) / n AS holder_country,
        expatriate::INT AS expatriate, additional_insurance::INT AS additional_insurance,
        gender_f, gender_e, paid, policy_age, insured_age, apply_days, start_year, start_month,
        premium_total, claimed_total, claims_total, payout_days_total, payout_ratio_total,
        premium_active_year, claimed_active_year, claims_active_year, payout_days_active_year,
        payout_ratio_active_year
    FROM weighted
)
SELECT unnest(_row),
    (COLUMNS('^[a-z].*') - min(COLUMNS('^[a-z].*')) FILTER (_row.split = 'train') OVER ())::DOUBLE
    / coalesce(nullif(
        max(COLUMNS('^[a-z].*')) FILTER (_row.split = 'train') OVER ()
        - min(COLUMNS('^[a-z].*')) FILTER (_row.split = 'train') OVER (), 0), 1)::DOUBLE AS "\0"
FROM encoded
WHERE encoded.nationality > 0 AND encoded.holder_country > 0
