SELECT d.tariff_code, d.product_code, d.product_name, d.product_code[1:4] AS product_family,
    v.valid_from AS adjustment_date, d.* EXCLUDE (tariff_code, product_code, product_name)
FROM premium_definitions d JOIN tariff_versions v ON v.tariff_code = d.tariff_code
