-- uses: premium_lines, ledger_country_regions
SELECT main_product_code, coalesce(o.region, 'XX') AS origin, coalesce(s.region, 'XX') AS stay,
    coalesce(sum(net_amount), 0)::DECIMAL(28, 2) AS sum_premium, avg(net_amount) AS mean_premium,
    count(contract_id) AS count_contract, count(DISTINCT contract_id) AS nunique_contract
FROM premium_lines l
LEFT JOIN ledger_country_regions o ON o.country_code = l.nationality
LEFT JOIN ledger_country_regions s ON s.country_code = l.country_code
WHERE main_product_code IS NOT NULL
GROUP BY ALL
