-- uses: country_list_load
SELECT country_code, CASE WHEN country_code IN ('DE', 'XX') THEN country_code ELSE region END
    AS region
FROM (SELECT nationality AS country_code FROM ledger UNION SELECT country_code FROM ledger)
LEFT JOIN country_list_load USING (country_code)
