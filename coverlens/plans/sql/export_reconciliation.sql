-- uses: contract_activity, contract_pseudonyms, contract_features_export
WITH judged AS (
    SELECT contract_id, product_code,
        CASE
            WHEN contract_id IS NULL THEN 'no_contract'
            WHEN contract_id NOT IN (SELECT contract_id FROM policies) THEN 'unknown'
            WHEN sign_date IS NULL THEN 'unsigned'
            WHEN cancel_date IS NOT NULL THEN 'cancelled'
            WHEN coalesce(start_date < DATE '2017-01-01', true) THEN 'early'
            WHEN NOT EXISTS (FROM persons WHERE person_id = insured_id) THEN 'no_person'
            WHEN NOT EXISTS (
                FROM persons JOIN person_groups USING (group_code)
                WHERE person_id = insured_id AND group_name NOT ILIKE '%test%'
            ) THEN 'group'
            WHEN NOT EXISTS (FROM holder_addresses a WHERE a.holder_id = p.holder_id)
                THEN 'no_address'
            WHEN contract_id NOT IN (SELECT contract_id FROM contract_activity) THEN 'no_lines'
            ELSE 'exported'
        END AS outcome
    FROM (SELECT contract_id FROM policies UNION SELECT contract_id FROM ledger)
    LEFT JOIN policies p USING (contract_id)
), items AS (
    SELECT product_code, outcome, contract_id FROM judged
    UNION ALL BY NAME
    SELECT j.product_code, outcome, entry_id, line_kind, net_amount
    FROM judged j JOIN ledger l ON j.contract_id IS NOT DISTINCT FROM l.contract_id
    UNION ALL BY NAME
    SELECT j.product_code, outcome, premium_total
    FROM judged j JOIN contract_pseudonyms USING (contract_id)
    JOIN contract_features_export USING (contract_ref)
)
SELECT product_code, outcome, count(contract_id) AS contracts, count(entry_id) AS lines,
    coalesce(sum(net_amount) FILTER (line_kind = 'P'), 0)::DECIMAL(28, 2) AS premium,
    coalesce(sum(net_amount) FILTER (line_kind = 'S'), 0)::DECIMAL(28, 2) AS payout,
    coalesce(sum(premium_total), 0)::DECIMAL(28, 2) AS exported_premium
FROM items GROUP BY product_code, outcome
