-- uses: ledger_normalize, contract_features_export, premium_extract, product_export
-- uses: product_name_map, tariff_matrix, product_activity
SELECT *, DATE '2023-09-23' AS as_of
FROM (
    SELECT 'ledger_normalize' AS mart, count(*) AS row_count FROM ledger_normalize
    UNION ALL SELECT 'policy_master', count(*) FROM policy_master
    UNION ALL SELECT 'contract_activity', count(*) FROM contract_activity
    UNION ALL SELECT 'contract_pseudonyms', count(*) FROM contract_pseudonyms
    UNION ALL SELECT 'product_pseudonyms', count(*) FROM product_pseudonyms
    UNION ALL SELECT 'product_name_map', count(*) FROM product_name_map
    UNION ALL SELECT 'contract_features_export', count(*) FROM contract_features_export
    UNION ALL SELECT 'premium_extract', count(*) FROM premium_extract
    UNION ALL SELECT 'product_export', count(*) FROM product_export
    UNION ALL SELECT 'tariff_matrix', count(*) FROM tariff_matrix
    UNION ALL SELECT 'tariff_definitions', count(*) FROM tariff_definitions
    UNION ALL SELECT 'product_activity', count(*) FROM product_activity
)
