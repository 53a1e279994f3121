-- Every ledger line with the completed years of person and contract at treatment and at premium.
SELECT *,
    year(treat_start) - year(birth_date)
        - (birth_date + to_years((year(treat_start) - year(birth_date))::INT) > treat_start)::INT
        AS person_at_treatment,
    year(treat_start) - year(start_date)
        - (start_date + to_years((year(treat_start) - year(start_date))::INT) > treat_start)::INT
        AS policy_at_treatment,
    year(period_start) - year(birth_date)
        - (birth_date + to_years((year(period_start) - year(birth_date))::INT) > period_start)::INT
        AS person_at_premium,
    year(period_start) - year(start_date)
        - (start_date + to_years((year(period_start) - year(start_date))::INT) > period_start)::INT
        AS policy_at_premium
FROM ledger
