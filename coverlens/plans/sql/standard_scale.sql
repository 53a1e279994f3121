-- uses: contracts_split_by_date
WITH measures AS (
    SELECT {'contract_ref': contract_ref, 'split': split} AS _row, insured_age, policy_age,
        apply_days, premium_total, claimed_total, claims_total, payout_days_total
    FROM contracts_split_by_date
)
SELECT unnest(_row),
    (COLUMNS('^[a-z].*') - avg(COLUMNS('^[a-z].*')) FILTER (_row.split = 'train') OVER ())
    / coalesce(nullif(stddev_pop(COLUMNS('^[a-z].*')) FILTER (_row.split = 'train') OVER (), 0), 1)
    AS "\0"
FROM measures
