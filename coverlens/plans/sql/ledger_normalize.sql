-- uses: ledger_ages
SELECT entry_id, contract_id, line_kind,
    CASE WHEN line_kind = 'S' THEN 'Claim' ELSE 'Premium' END AS kind_text,
    period_start, net_amount,
    CASE WHEN line_kind = 'P' THEN net_amount END AS premium_amount,
    CASE WHEN line_kind = 'S' THEN net_amount END AS payout_amount,
    claimed_amount, retained_amount,
    CASE WHEN line_kind = 'S' THEN close_date - claim_date END::INT AS payout_days,
    person_at_treatment::INT AS age_at_treatment,
    policy_at_treatment::INT AS policy_age_at_treatment,
    CASE WHEN line_kind IS DISTINCT FROM 'S' THEN person_at_premium END::INT AS age_at_premium,
    CASE WHEN line_kind IS DISTINCT FROM 'S' THEN policy_at_premium END::INT
        AS policy_age_at_premium,
    CASE line_kind WHEN 'S' THEN person_at_treatment WHEN 'P' THEN person_at_premium END::INT
        AS line_age,
    CASE line_kind WHEN 'S' THEN policy_at_treatment WHEN 'P' THEN policy_at_premium END::INT
        AS line_policy_age
FROM ledger_ages
