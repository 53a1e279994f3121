SELECT contract_id, row_number() OVER (ORDER BY contract_id) AS ordinal,
    'p' || ordinal AS contract_ref
FROM (SELECT DISTINCT contract_id FROM ledger WHERE contract_id IS NOT NULL)
